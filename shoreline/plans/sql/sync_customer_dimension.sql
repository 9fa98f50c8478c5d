WITH s AS (
  SELECT customer_id, load_date, arg_max(customer_name, loaded_at) AS customer_name, arg_max(email, loaded_at) AS email,
         arg_max(country, loaded_at) AS country
  FROM (SELECT DISTINCT * FROM customer_stage) GROUP BY customer_id, load_date),
d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) - 1 AS day_no FROM (SELECT DISTINCT load_date FROM s)),
top AS (SELECT max(day_no) AS last_no FROM d),
x AS (SELECT s.*, d.day_no,
             lag(d.day_no) OVER w AS prev_day, lead(d.day_no) OVER w AS next_day,
             lag(customer_name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(country) OVER w AS p_country,
             row_number() OVER (PARTITION BY customer_id ORDER BY d.day_no DESC) AS from_end
      FROM s JOIN d USING (load_date) WINDOW w AS (PARTITION BY customer_id ORDER BY d.day_no)),
ev AS (
  SELECT customer_id, day_no AS ev_day FROM x
  WHERE prev_day IS NULL OR prev_day < day_no - 1 OR customer_name IS DISTINCT FROM p_name
        OR email IS DISTINCT FROM p_email OR country IS DISTINCT FROM p_country
  UNION ALL
  SELECT customer_id, day_no + 1 FROM x, top WHERE (next_day IS NULL OR next_day > day_no + 1) AND day_no < top.last_no),
last_ev AS (SELECT customer_id, max(ev_day) AS ev_day FROM ev GROUP BY customer_id),
firsts AS (SELECT customer_id, min(day_no) AS first_day FROM x GROUP BY customer_id)
SELECT x.customer_id, x.customer_name, x.email, x.country, x.day_no = top.last_no AS is_active,
       df.load_date AS created_on, du.load_date AS updated_on
FROM x, top
JOIN firsts f ON f.customer_id = x.customer_id
JOIN d df ON df.day_no = f.first_day
JOIN last_ev le ON le.customer_id = x.customer_id
JOIN d du ON du.day_no = le.ev_day
WHERE x.from_end = 1
