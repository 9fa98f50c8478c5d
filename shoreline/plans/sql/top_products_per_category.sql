WITH l AS (SELECT DISTINCT * FROM order_lines),
pp AS (
  SELECT p.category, p.product_id, p.product_name, sum(l.quantity * l.unit_price) AS revenue
  FROM l JOIN products p USING (product_id) GROUP BY p.category, p.product_id, p.product_name),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM pp)
SELECT category, product_id, product_name, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM r WHERE revenue_rank <= 3
