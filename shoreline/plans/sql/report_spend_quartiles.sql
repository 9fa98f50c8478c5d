WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT DISTINCT customer_id, first_name, last_name, loyalty_tier FROM shop_customers),
o AS (SELECT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
sp AS (
  SELECT o.customer_id, CAST(round(sum(l.quantity * l.unit_price * (100 - o.discount)) * 0.01, 2) AS DECIMAL(18,2)) AS total_spend
  FROM l JOIN o USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.loyalty_tier, sp.total_spend,
       CAST(ntile(4) OVER (ORDER BY sp.total_spend, c.customer_id) AS INTEGER) AS spend_quartile,
       percent_rank() OVER (ORDER BY sp.total_spend) AS percent_rank,
       cume_dist() OVER (ORDER BY sp.total_spend) AS cume_dist
FROM sp JOIN c USING (customer_id)
WHERE sp.total_spend IS NOT NULL
