WITH l AS (SELECT DISTINCT * FROM order_lines),
pp AS (
  SELECT p.category, p.product_id, p.product_name, sum(l.quantity) AS units_sold,
         CAST(round(sum(l.quantity * l.unit_price), 2) AS DECIMAL(18,2)) AS revenue
  FROM l JOIN products p USING (product_id) GROUP BY p.category, p.product_id, p.product_name)
SELECT category, product_id, product_name, units_sold, revenue
FROM pp
WHERE units_sold = (SELECT max(units_sold) FROM pp q WHERE q.category IS NOT DISTINCT FROM pp.category)
