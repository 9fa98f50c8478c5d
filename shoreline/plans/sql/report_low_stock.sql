SELECT product_id, product_name, category, stock_qty, reorder_level, reorder_level - stock_qty AS units_needed
FROM products
WHERE NOT is_discontinued AND stock_qty <= reorder_level
ORDER BY units_needed DESC, product_id
