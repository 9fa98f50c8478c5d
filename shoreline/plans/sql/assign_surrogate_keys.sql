WITH m AS (SELECT customer_id, min(load_date) AS first_load_date FROM customer_stage GROUP BY customer_id)
SELECT customer_id, CAST(row_number() OVER (ORDER BY first_load_date, customer_id) AS BIGINT) AS customer_key, first_load_date FROM m
