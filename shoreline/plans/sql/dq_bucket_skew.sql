WITH b AS (
  SELECT 'shop_customers' AS table_name, CAST(customer_id % 60 AS INTEGER) AS bucket, count(*) AS rows,
         (SELECT count(*) FROM shop_customers) AS total FROM shop_customers GROUP BY 2 UNION ALL
  SELECT 'shop_orders', CAST(customer_id % 60 AS INTEGER), count(*), (SELECT count(*) FROM shop_orders) FROM shop_orders GROUP BY 2)
SELECT table_name, bucket, rows, CAST(CAST((rows * 10000 * 2 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS pct
FROM b
