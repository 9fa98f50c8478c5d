WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
months AS (
  SELECT strftime(m, '%Y-%m') AS order_month
  FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS m
        FROM shop_orders)),
cats AS (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
rev AS (
  SELECT p.category, strftime(o.order_date, '%Y-%m') AS order_month, sum(l.quantity * l.unit_price * (100 - o.discount)) AS x
  FROM l JOIN o USING (order_id) JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1, 2)
SELECT cats.category, months.order_month, CAST(round(coalesce(rev.x, 0) * 0.01, 2) AS DECIMAL(18,2)) AS net_revenue
FROM cats CROSS JOIN months LEFT JOIN rev ON rev.category = cats.category AND rev.order_month = months.order_month
