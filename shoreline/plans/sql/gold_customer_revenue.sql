WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, country FROM shop_customers WHERE is_active),
l AS (SELECT DISTINCT * FROM order_lines),
s AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country, o.order_id, o.order_date,
         round(l.quantity * l.unit_price * (100 - o.discount) * 0.01, 2) AS line_amount
  FROM l JOIN shop_orders o USING (order_id) JOIN c ON c.customer_id = o.customer_id
  WHERE lower(trim(o.status)) = 'delivered'),
g AS (
  SELECT customer_id, customer_name, country, count(DISTINCT order_id) AS total_orders,
         coalesce(sum(line_amount), 0) AS t, max(order_date) AS last_order_date
  FROM s GROUP BY customer_id, customer_name, country)
SELECT customer_id, customer_name, country, total_orders, CAST(t AS DECIMAL(20,2)) AS total_revenue,
       CAST(sign(t) * CAST((CAST(abs(t) * 100 AS HUGEINT) * 2 + total_orders) // (2 * total_orders) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value,
       last_order_date
FROM g
