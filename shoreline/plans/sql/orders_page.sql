SELECT order_id, order_date, customer_id, status
FROM shop_orders
ORDER BY order_date DESC, order_id DESC
LIMIT 50 OFFSET 100
