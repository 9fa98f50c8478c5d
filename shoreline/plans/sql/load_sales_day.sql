WITH v AS (
  SELECT sales_id, customer_id, product_name, CAST(trim(sales_amount) AS DECIMAL(12,2)) AS sales_amount,
         CAST(strptime(sales_date, '%Y-%m-%d') AS DATE) AS sales_date, loaded_at
  FROM sales_feed
  WHERE regexp_full_match(trim(sales_amount), '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sales_date, '%Y-%m-%d') IS NOT NULL
    AND CAST(trim(sales_amount) AS DECIMAL(12,2)) > 0),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS rn FROM v) WHERE rn = 1)
SELECT c.sales_id, c.customer_id, p.product_id, c.sales_amount, c.sales_date
FROM c JOIN products p ON upper(trim(p.product_name)) = upper(trim(c.product_name))
WHERE c.customer_id IS NOT NULL AND c.product_name IS NOT NULL AND c.sales_date = DATE '2024-12-19'
