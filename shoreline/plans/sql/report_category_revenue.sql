WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.category, count(DISTINCT l.order_id) AS order_count, sum(l.quantity) AS units_sold,
       CAST(round(sum(l.quantity * l.unit_price), 2) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(CAST((CAST(sum(l.unit_price) * 100 AS HUGEINT) * 2 + count(l.unit_price)) // (2 * count(l.unit_price)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS avg_unit_price
FROM l JOIN products p USING (product_id)
GROUP BY p.category
