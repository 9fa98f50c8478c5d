WITH s AS (
  SELECT 'shop_customers' AS source, count(*) AS total_records, count(DISTINCT customer_id) AS unique_records,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND created_at IS NOT NULL) AS complete_records
  FROM shop_customers UNION ALL
  SELECT 'staff', count(*), count(DISTINCT employee_id),
         count(*) FILTER (WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND hire_date IS NOT NULL)
  FROM staff)
SELECT source, total_records, unique_records,
       CAST(CAST((unique_records * 10000 * 2 + total_records) // (2 * total_records) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS uniqueness_pct,
       complete_records,
       CAST(CAST((complete_records * 10000 * 2 + total_records) // (2 * total_records) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS completeness_pct
FROM s
