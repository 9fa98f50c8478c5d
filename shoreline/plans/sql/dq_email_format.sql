SELECT 'shop_customers' AS table_name, count(*) AS total, count(*) FILTER (WHERE email LIKE '%@%') AS valid,
       count(*) FILTER (WHERE email NOT LIKE '%@%') AS invalid, count(*) FILTER (WHERE email IS NULL) AS missing
FROM shop_customers UNION ALL
SELECT 'staff', count(*), count(*) FILTER (WHERE email LIKE '%@%'), count(*) FILTER (WHERE email NOT LIKE '%@%'),
       count(*) FILTER (WHERE email IS NULL) FROM staff UNION ALL
SELECT 'customer_stage', count(*), count(*) FILTER (WHERE email LIKE '%@%'), count(*) FILTER (WHERE email NOT LIKE '%@%'),
       count(*) FILTER (WHERE email IS NULL) FROM customer_stage
