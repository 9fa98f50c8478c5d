WITH r AS (
  SELECT response_id, fetched_at, unnest(CAST(json(body) AS JSON[])) AS rec
  FROM api_pages_raw WHERE endpoint = 'posts' AND http_status = 200 AND json_valid(body)
    AND json_type(json(body)) = 'ARRAY'),
p AS (
  SELECT CAST(rec->>'$.id' AS BIGINT) AS id, CAST(rec->>'$.userId' AS BIGINT) AS user_id, rec->>'$.title' AS title,
         rec->>'$.body' AS body, CAST(replace(rec->>'$.updatedAt', 'Z', '') AS TIMESTAMP) AS updated_at,
         fetched_at, response_id
  FROM r)
SELECT id, user_id, title, body, updated_at, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) AS rn FROM p WHERE id IS NOT NULL)
WHERE rn = 1
