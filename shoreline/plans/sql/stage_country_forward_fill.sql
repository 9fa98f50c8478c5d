WITH s AS (
  SELECT customer_id, load_date, arg_max(country, loaded_at) AS country
  FROM (SELECT DISTINCT * FROM customer_stage) GROUP BY customer_id, load_date)
SELECT customer_id, load_date, country,
       last_value(nullif(country, '') IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY load_date ROWS UNBOUNDED PRECEDING) AS country_filled
FROM s
