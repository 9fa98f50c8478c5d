SELECT l.*
FROM order_lines l
WHERE l.order_id NOT IN (SELECT order_id FROM shop_orders WHERE lower(trim(status)) = 'cancelled')
