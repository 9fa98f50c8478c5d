WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
d AS (
  SELECT CAST(o.order_date AS DATE) AS day, CAST(round(sum(l.quantity * l.unit_price * (100 - o.discount)) * 0.01, 2) AS DECIMAL(18,2)) AS net
  FROM l JOIN o USING (order_id) GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
e AS (SELECT day, coalesce(net, 0) AS net FROM c LEFT JOIN d USING (day))
SELECT e.day AS order_day, CAST(year(e.day) AS INTEGER) AS year, CAST(quarter(e.day) AS INTEGER) AS quarter,
  CAST(weekofyear(e.day) AS INTEGER) AS week_of_year, CAST(dayofweek(e.day) + 1 AS INTEGER) AS day_of_week, e.net AS net_revenue,
  p.net AS comparable_revenue,
  CASE WHEN p.net <> 0 THEN CAST(round(100 * (CAST(e.net AS DOUBLE) - CAST(p.net AS DOUBLE)) / CAST(p.net AS DOUBLE), 2) AS DECIMAL(24,2)) END AS change_pct
FROM e LEFT JOIN e p ON p.day = e.day - 364
