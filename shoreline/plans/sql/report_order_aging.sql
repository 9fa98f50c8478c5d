WITH c AS (SELECT DISTINCT customer_id, first_name, last_name FROM shop_customers),
x AS (
  SELECT o.order_id, o.order_date, o.status, c.first_name || ' ' || c.last_name AS customer_name,
         CAST(date_diff('day', CAST(o.order_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_order
  FROM shop_orders o JOIN c USING (customer_id)
  WHERE o.order_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY)
SELECT *, CASE WHEN days_since_order <= 7 THEN 'This Week' WHEN days_since_order <= 30 THEN 'This Month'
               WHEN days_since_order <= 90 THEN 'Last 90 Days' ELSE 'Older' END AS order_aging
FROM x
