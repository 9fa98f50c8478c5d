WITH h AS (SELECT DISTINCT * FROM product_history)
SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
       count(*) FILTER (WHERE change_type = 'insert') AS inserts, count(*) FILTER (WHERE change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE change_type = 'update_postimage') AS updates, count(DISTINCT product_id) AS products
FROM h GROUP BY commit_version
