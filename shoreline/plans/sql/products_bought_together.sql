WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
c AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM i) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c b ON b.product_id = product_b
