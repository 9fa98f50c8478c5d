WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, country FROM shop_customers WHERE is_active),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country, o.order_id, o.order_date,
       l.order_item_id, l.product_id, l.quantity,
       CAST(round(l.quantity * l.unit_price * (100 - o.discount) * 0.01, 2) AS DECIMAL(18,2)) AS line_amount, o.status
FROM l JOIN shop_orders o USING (order_id) JOIN c ON c.customer_id = o.customer_id
