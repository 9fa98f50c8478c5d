WITH c AS (SELECT product_id, count(*) AS rows FROM order_lines GROUP BY product_id),
m AS (SELECT quantile_disc(rows, 0.5) AS med FROM c)
SELECT product_id, rows, rows / (SELECT count(*) FROM order_lines) AS share, rows > 5 * m.med AS is_hot
FROM c, m
