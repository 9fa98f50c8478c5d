SELECT p.product_id, p.product_name,
       (SELECT count(DISTINCT l.order_id) FROM order_lines l WHERE l.product_id = p.product_id) AS order_count
FROM products p
WHERE (SELECT count(DISTINCT l.order_id) FROM order_lines l WHERE l.product_id = p.product_id) > 3
