WITH s AS (
  SELECT customer_id, load_date, arg_max(customer_name, loaded_at) AS customer_name, arg_max(email, loaded_at) AS email,
         arg_max(country, loaded_at) AS country
  FROM (SELECT DISTINCT * FROM customer_stage) GROUP BY customer_id, load_date),
d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) - 1 AS day_no FROM (SELECT DISTINCT load_date FROM s)),
x AS (SELECT s.*, d.day_no,
             lag(d.day_no) OVER w AS prev_day, lag(customer_name) OVER w AS p_name, lag(email) OVER w AS p_email,
             lag(country) OVER w AS p_country
      FROM s JOIN d USING (load_date) WINDOW w AS (PARTITION BY customer_id ORDER BY d.day_no)),
y AS (SELECT *, CASE WHEN prev_day IS NULL OR prev_day <> day_no - 1 OR customer_name IS DISTINCT FROM p_name
                          OR email IS DISTINCT FROM p_email OR country IS DISTINCT FROM p_country THEN 1 ELSE 0 END AS new_run
      FROM x),
z AS (SELECT *, sum(new_run) OVER (PARTITION BY customer_id ORDER BY day_no ROWS UNBOUNDED PRECEDING) AS version FROM y),
runs AS (SELECT customer_id, version, arg_min(customer_name, day_no) AS customer_name, arg_min(email, day_no) AS email,
                arg_min(country, day_no) AS country, min(load_date) AS valid_from, max(day_no) AS last_day
         FROM z GROUP BY customer_id, version)
SELECT r.customer_id, CAST(r.version AS INTEGER) AS version, r.customer_name, r.email, r.country, r.valid_from,
       d.load_date AS valid_to, d.load_date IS NULL AS is_current
FROM runs r LEFT JOIN d ON d.day_no = r.last_day + 1
