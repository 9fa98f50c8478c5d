WITH v AS (
  SELECT sales_id, customer_id, CAST(trim(sales_amount) AS DECIMAL(12,2)) AS sales_amount,
         CAST(strptime(sales_date, '%Y-%m-%d') AS DATE) AS sales_date, loaded_at
  FROM sales_feed
  WHERE regexp_full_match(trim(sales_amount), '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sales_date, '%Y-%m-%d') IS NOT NULL
    AND CAST(trim(sales_amount) AS DECIMAL(12,2)) > 0),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS rn FROM v) WHERE rn = 1 AND customer_id IS NOT NULL)
SELECT sales_id, customer_id, sales_date, sales_amount,
       CAST(sum(sales_amount) OVER (PARTITION BY customer_id ORDER BY sales_date RANGE UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS running_total,
       lag(sales_amount) OVER (PARTITION BY customer_id ORDER BY sales_date, sales_id) AS prev_amount,
       lead(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date, sales_id) AS next_sales_date
FROM c
