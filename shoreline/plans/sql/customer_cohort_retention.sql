WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM shop_orders),
f AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY customer_id),
z AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM o)) + 1)) AS months_since FROM z),
a AS (SELECT cohort, date_diff('month', cohort, m) AS months_since, count(*) AS n FROM o JOIN f USING (customer_id) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_customers,
  CAST((coalesce(n, 0) * 20000 + cohort_size) // (2 * cohort_size) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM g LEFT JOIN a USING (cohort, months_since)
