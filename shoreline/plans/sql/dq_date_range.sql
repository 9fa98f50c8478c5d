SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, min(created_at) AS min_value, max(created_at) AS max_value,
       CAST(date_diff('day', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE)) AS INTEGER) AS span_days,
       count(created_at) AS non_null_count FROM shop_customers UNION ALL
SELECT 'shop_orders', 'order_date', min(order_date), max(order_date),
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS INTEGER), count(order_date) FROM shop_orders UNION ALL
SELECT 'staff', 'hire_date', CAST(min(hire_date) AS TIMESTAMP), CAST(max(hire_date) AS TIMESTAMP),
       CAST(date_diff('day', min(hire_date), max(hire_date)) AS INTEGER), count(hire_date) FROM staff UNION ALL
SELECT 'sales_feed', 'loaded_at', min(loaded_at), max(loaded_at),
       CAST(date_diff('day', CAST(min(loaded_at) AS DATE), CAST(max(loaded_at) AS DATE)) AS INTEGER), count(loaded_at) FROM sales_feed
