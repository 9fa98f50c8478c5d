WITH s AS (
  SELECT customer_id, load_date, arg_max(customer_name, loaded_at) AS customer_name, arg_max(email, loaded_at) AS email,
         arg_max(country, loaded_at) AS country
  FROM (SELECT DISTINCT * FROM customer_stage) GROUP BY customer_id, load_date),
d AS (SELECT load_date, CAST(row_number() OVER (ORDER BY load_date) - 1 AS BIGINT) AS v FROM (SELECT DISTINCT load_date FROM s)),
sv AS (SELECT s.*, d.v FROM s JOIN d USING (load_date)),
pairs AS (
  SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, coalesce(n.v, o.v + 1) AS v,
         n.customer_name AS n_name, n.email AS n_email, n.country AS n_country,
         o.customer_name AS o_name, o.email AS o_email, o.country AS o_country,
         n.customer_id IS NOT NULL AS in_new, o.customer_id IS NOT NULL AS in_old
  FROM sv n FULL JOIN sv o ON n.customer_id = o.customer_id AND n.v = o.v + 1),
ch AS (
  SELECT customer_id, n_name AS customer_name, n_email AS email, n_country AS country, 'insert' AS change_type, v FROM pairs WHERE in_new AND NOT in_old
  UNION ALL SELECT customer_id, o_name, o_email, o_country, 'delete', v FROM pairs WHERE in_old AND NOT in_new
  UNION ALL SELECT customer_id, o_name, o_email, o_country, 'update_preimage', v FROM pairs
    WHERE in_new AND in_old AND (n_name IS DISTINCT FROM o_name OR n_email IS DISTINCT FROM o_email OR n_country IS DISTINCT FROM o_country)
  UNION ALL SELECT customer_id, n_name, n_email, n_country, 'update_postimage', v FROM pairs
    WHERE in_new AND in_old AND (n_name IS DISTINCT FROM o_name OR n_email IS DISTINCT FROM o_email OR n_country IS DISTINCT FROM o_country))
SELECT ch.customer_id, ch.customer_name, ch.email, ch.country, ch.change_type, ch.v AS commit_version, d.load_date AS commit_date
FROM ch JOIN d ON d.v = ch.v
