SELECT 'staff' AS source, employee_id AS contact_id, first_name, last_name, email, phone, NULL AS city, department_id
FROM staff
UNION ALL
SELECT 'customer', customer_id, first_name, last_name, email, phone, city, NULL FROM shop_customers
