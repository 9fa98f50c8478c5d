WITH RECURSIVE a AS (SELECT DISTINCT customer_id, email, phone FROM shop_customers),
v AS (
  SELECT customer_id, nfc_normalize(lower(trim(email))) AS value FROM a WHERE email LIKE '%@%'
  UNION
  SELECT s.customer_id, nfc_normalize(lower(trim(s.email))) FROM customer_stage s JOIN a USING (customer_id) WHERE s.email LIKE '%@%'
  UNION
  SELECT customer_id, 'tel ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM a WHERE regexp_matches(phone, '[0-9]')),
e AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM v x JOIN v y ON x.value = y.value AND x.customer_id <> y.customer_id),
r AS (SELECT a, a AS b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
p AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS group_size FROM r GROUP BY a)
SELECT * FROM p
