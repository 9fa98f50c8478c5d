SELECT DISTINCT c.customer_id, c.first_name, c.last_name, c.email, c.created_at
FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
