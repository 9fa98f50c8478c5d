SELECT 'departments' AS table_name, count(*) AS row_count FROM departments UNION ALL
SELECT 'staff', count(*) FROM staff UNION ALL
SELECT 'shop_customers', count(*) FROM shop_customers UNION ALL
SELECT 'products', count(*) FROM products UNION ALL
SELECT 'shop_orders', count(*) FROM shop_orders UNION ALL
SELECT 'order_lines', count(*) FROM order_lines UNION ALL
SELECT 'sales_feed', count(*) FROM sales_feed UNION ALL
SELECT 'customer_stage', count(*) FROM customer_stage UNION ALL
SELECT 'product_history', count(*) FROM product_history UNION ALL
SELECT 'api_pages_raw', count(*) FROM api_pages_raw UNION ALL
SELECT 'landing_lines', count(*) FROM landing_lines
