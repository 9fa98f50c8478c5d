WITH l AS (SELECT DISTINCT * FROM order_lines),
b AS (
  SELECT p.category, upper(substr(trim(o.status), 1, 1)) || lower(substr(trim(o.status), 2)) AS order_status,
         l.quantity * l.unit_price * (100 - o.discount) AS x
  FROM l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id))
SELECT CASE WHEN grouping(category) = 1 THEN 'ALL CATEGORIES' ELSE category END AS category,
       CASE WHEN grouping(order_status) = 1 THEN 'ALL STATUSES' ELSE order_status END AS order_status,
       grouping(category) = 1 AS is_category_total, grouping(order_status) = 1 AS is_status_total,
       CAST(round(sum(x) * 0.01, 2) AS DECIMAL(18,2)) AS net_revenue
FROM b
GROUP BY GROUPING SETS ((category, order_status), (category), (order_status), ())
