WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT DISTINCT customer_id, first_name, last_name, loyalty_tier FROM shop_customers),
o AS (SELECT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
per AS (
  SELECT o.customer_id, sum(l.quantity * l.unit_price * (100 - o.discount)) * 0.01 AS net,
         count(DISTINCT o.order_id) AS total_orders
  FROM l JOIN o USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier,
       CAST(round(per.net, 2) AS DECIMAL(18,2)) AS net_revenue, per.total_orders
FROM per JOIN c USING (customer_id)
ORDER BY net_revenue DESC NULLS LAST, customer_id
LIMIT 5
