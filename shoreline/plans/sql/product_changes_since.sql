SELECT DISTINCT product_id, product_name, category, unit_price, stock_qty, change_type, commit_version, commit_timestamp
FROM product_history WHERE commit_version >= 200
