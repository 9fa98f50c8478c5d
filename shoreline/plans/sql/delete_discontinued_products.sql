SELECT product_id, product_name, stock_qty, is_discontinued
FROM products
WHERE NOT (is_discontinued AND stock_qty = 0)
