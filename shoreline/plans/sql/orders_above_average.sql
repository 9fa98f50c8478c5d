WITH l AS (SELECT DISTINCT * FROM order_lines),
per AS (
  SELECT o.order_id, sum(l.quantity * l.unit_price * (100 - o.discount)) * 0.01 AS net
  FROM l JOIN shop_orders o USING (order_id) GROUP BY o.order_id HAVING net IS NOT NULL),
s AS (SELECT sum(net) AS total, count(*) AS n FROM per)
SELECT per.order_id, CAST(round(per.net, 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(CAST((CAST(s.total * 1000000 AS HUGEINT) * 2 + s.n * 10000) // (2 * s.n * 10000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_net
FROM per, s
WHERE per.net * s.n > s.total
