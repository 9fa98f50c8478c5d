WITH c AS (SELECT DISTINCT customer_id, first_name, last_name FROM shop_customers),
n AS (SELECT customer_id, first_name || ' ' || last_name AS full_name, trim(first_name || ' ' || last_name, ' ') AS t FROM c)
SELECT customer_id, full_name,
       CASE WHEN strpos(t, ' ') > 0 THEN substr(t, 1, strpos(t, ' ') - 1) ELSE t END AS name_first,
       CASE WHEN strpos(t, ' ') > 0 THEN substr(t, strpos(t, ' ') + 1) END AS name_last
FROM n
