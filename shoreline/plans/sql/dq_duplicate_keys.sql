SELECT 'shop_customers' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1 UNION ALL
SELECT 'order_lines', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*) FROM order_lines GROUP BY order_item_id HAVING count(*) > 1 UNION ALL
SELECT 'sales_feed', 'sales_id', CAST(sales_id AS VARCHAR), count(*) FROM sales_feed GROUP BY sales_id HAVING count(*) > 1 UNION ALL
SELECT 'api_pages_raw', 'response_id', CAST(response_id AS VARCHAR), count(*) FROM api_pages_raw GROUP BY response_id HAVING count(*) > 1
