WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_id, o.status, o.discount, count(*) AS line_count,
       CAST(round(sum(l.quantity * l.unit_price), 2) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(round(sum(l.quantity * l.unit_price * (100 - o.discount)) * 0.01, 2) AS DECIMAL(18,2)) AS net_revenue
FROM l JOIN shop_orders o USING (order_id)
GROUP BY o.order_id, o.status, o.discount
