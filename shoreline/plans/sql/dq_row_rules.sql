WITH v AS (
  SELECT 'shop_customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'email_not_null' AS rule FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'tier_valid' FROM shop_customers
    WHERE loyalty_tier IS NOT NULL AND upper(rtrim(loyalty_tier)) NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
  UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'email_length' FROM shop_customers WHERE length(email) > 150
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'price_nonneg' FROM products WHERE unit_price < 0
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'stock_nonneg' FROM products WHERE stock_qty < 0
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'category_not_null' FROM products WHERE category IS NULL
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'status_valid' FROM shop_orders
    WHERE status IS NOT NULL AND upper(rtrim(status)) NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'discount_range' FROM shop_orders WHERE discount < 0 OR discount > 100
  UNION ALL SELECT 'order_lines', CAST(order_item_id AS VARCHAR), 'quantity_positive' FROM order_lines WHERE quantity <= 0
  UNION ALL SELECT 'order_lines', CAST(order_item_id AS VARCHAR), 'price_not_null' FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'order_lines', CAST(order_item_id AS VARCHAR), 'price_nonneg' FROM order_lines WHERE unit_price < 0)
SELECT table_name, row_key, rule, count(*) AS occurrences FROM v GROUP BY ALL
