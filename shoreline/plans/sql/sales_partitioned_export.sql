WITH v AS (
  SELECT sales_id, customer_id, upper(trim(product_name)) AS product_name,
         CAST(trim(sales_amount) AS DECIMAL(12,2)) AS sales_amount, CAST(strptime(sales_date, '%Y-%m-%d') AS DATE) AS sales_date, loaded_at
  FROM sales_feed
  WHERE regexp_full_match(trim(sales_amount), '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sales_date, '%Y-%m-%d') IS NOT NULL
    AND CAST(trim(sales_amount) AS DECIMAL(12,2)) > 0),
c AS (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS rn FROM v)
SELECT sales_id, customer_id, product_name, sales_amount, sales_date, CAST(month(sales_date) AS INTEGER) AS month,
       CAST(year(sales_date) AS INTEGER) AS year
FROM c WHERE rn = 1
