SELECT DISTINCT c.customer_id, c.first_name, c.last_name, c.loyalty_tier
FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id AND lower(trim(o.status)) = 'delivered')
