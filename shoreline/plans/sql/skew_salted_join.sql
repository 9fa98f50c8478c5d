SELECT l.order_item_id, l.product_id, l.quantity, p.product_name, p.category
FROM order_lines l LEFT JOIN products p USING (product_id)
