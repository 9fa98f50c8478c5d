SELECT product_id, count(*) AS line_count, sum(quantity) AS units FROM order_lines GROUP BY product_id
