WITH r AS (
  SELECT response_id, fetched_at, unnest(CAST(json(body) AS JSON[])) AS rec
  FROM api_pages_raw WHERE endpoint = 'users' AND http_status = 200 AND json_valid(body)
    AND json_type(json(body)) = 'ARRAY'),
u AS (
  SELECT CAST(rec->>'$.id' AS BIGINT) AS id, rec->>'$.name' AS name, rec->>'$.username' AS username,
         rec->>'$.email' AS email, rec->>'$.phone' AS phone, rec->>'$.website' AS website,
         rec->>'$.address.street' AS street, rec->>'$.address.suite' AS suite, rec->>'$.address.city' AS city,
         rec->>'$.address.zipcode' AS zipcode, fetched_at, response_id
  FROM r)
SELECT id, name, username, email, phone, website, street, suite, city, zipcode
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) AS rn FROM u WHERE id IS NOT NULL)
WHERE rn = 1
