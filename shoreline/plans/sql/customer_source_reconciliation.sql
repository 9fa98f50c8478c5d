WITH s AS (
  SELECT DISTINCT customer_id, nfc_normalize(lower(trim(first_name) || ' ' || trim(last_name))) AS name,
    nfc_normalize(lower(trim(coalesce(email, '')))) AS email, nfc_normalize(lower(trim(coalesce(country, '')))) AS country FROM shop_customers),
w AS (
  SELECT customer_id, nfc_normalize(lower(trim(coalesce(customer_name, '')))) AS name, nfc_normalize(lower(trim(coalesce(email, '')))) AS email,
    nfc_normalize(lower(trim(coalesce(country, '')))) AS country
  FROM (SELECT DISTINCT * FROM customer_stage) WHERE load_date = (SELECT max(load_date) FROM customer_stage)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1)
SELECT coalesce(s.customer_id, w.customer_id) AS customer_id,
  CASE WHEN w.customer_id IS NULL THEN 'missing_in_warehouse' WHEN s.customer_id IS NULL THEN 'missing_in_shop' ELSE 'different' END AS finding,
  s.name <> w.name AS name_differs, s.email <> w.email AS email_differs, s.country <> w.country AS country_differs
FROM s FULL JOIN w ON s.customer_id = w.customer_id
WHERE s.customer_id IS NULL OR w.customer_id IS NULL OR s.name <> w.name OR s.email <> w.email OR s.country <> w.country
