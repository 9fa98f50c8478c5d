WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT DISTINCT customer_id, first_name, last_name FROM shop_customers)
SELECT l.order_item_id, o.order_id, o.order_date, o.status, c.first_name || ' ' || c.last_name AS customer_name,
       s.first_name || ' ' || s.last_name AS employee_name, p.product_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total
FROM l JOIN shop_orders o USING (order_id)
JOIN c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN staff s ON s.employee_id = o.employee_id
