WITH f AS (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at, source_file) AS rn FROM sales_feed),
k AS (
  SELECT sales_id, loaded_at, customer_id, nullif(trim(product_name), '') AS product_name,
    CASE WHEN regexp_full_match(trim(sales_amount), '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?')
         THEN nullif(TRY_CAST(replace(trim(sales_amount), ',', '') AS DECIMAL(12,2)), 0) END AS sales_amount,
    CASE WHEN regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sales_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(sales_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(sales_date, '%d/%m/%Y') AS DATE) END AS sales_date
  FROM f WHERE rn = 1),
g AS (
  SELECT * FROM k
  WHERE (customer_id IS NULL)::INT + (product_name IS NULL)::INT + (sales_amount IS NULL)::INT + (sales_date IS NULL)::INT < 2),
m AS (SELECT CAST(round(sum(sales_amount) * 1.0 / count(sales_amount), 2) AS DECIMAL(12,2)) AS mean FROM g)
SELECT sales_id, customer_id, coalesce(product_name, 'UNKNOWN') AS product_name, coalesce(sales_amount, mean) AS sales_amount,
  coalesce(sales_date, CAST(loaded_at AS DATE)) AS sales_date,
  CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN product_name IS NULL THEN 'product_name'
       WHEN sales_amount IS NULL THEN 'sales_amount' WHEN sales_date IS NULL THEN 'sales_date' END AS missing_value
FROM g, m
