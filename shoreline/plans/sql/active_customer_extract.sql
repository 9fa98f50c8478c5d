SELECT DISTINCT customer_id, first_name, last_name, email, phone, country, created_at
FROM shop_customers WHERE is_active
