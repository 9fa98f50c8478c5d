SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, l.product_id, l.quantity
FROM order_lines l JOIN shop_orders o USING (order_id)
