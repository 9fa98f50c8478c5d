WITH l AS (SELECT DISTINCT * FROM order_lines),
cat AS (SELECT p.category, sum(l.quantity * l.unit_price) AS gross FROM l JOIN products p USING (product_id) GROUP BY p.category)
SELECT category, CAST(round(gross, 2) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(round(CAST(gross * 100 AS DECIMAL(38,6)) / (SELECT sum(gross) FROM cat), 2) AS DECIMAL(5,2)) AS pct_of_total
FROM cat
