WITH s AS (
  SELECT 'sales_feed' AS source, 'loaded_at' AS column_name, max(loaded_at) AS newest,
         count(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-01-01' - INTERVAL 24 HOUR AND loaded_at <= TIMESTAMP '2025-01-01') AS rows_last_day
  FROM sales_feed UNION ALL
  SELECT 'customer_stage', 'loaded_at', max(loaded_at),
         count(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-01-01' - INTERVAL 24 HOUR AND loaded_at <= TIMESTAMP '2025-01-01') FROM customer_stage UNION ALL
  SELECT 'api_pages_raw', 'fetched_at', max(fetched_at),
         count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-01-01' - INTERVAL 24 HOUR AND fetched_at <= TIMESTAMP '2025-01-01') FROM api_pages_raw UNION ALL
  SELECT 'landing_lines', 'modified_at', max(modified_at),
         count(*) FILTER (WHERE modified_at > TIMESTAMP '2025-01-01' - INTERVAL 24 HOUR AND modified_at <= TIMESTAMP '2025-01-01') FROM landing_lines UNION ALL
  SELECT 'product_history', 'commit_timestamp', max(commit_timestamp),
         count(*) FILTER (WHERE commit_timestamp > TIMESTAMP '2025-01-01' - INTERVAL 24 HOUR AND commit_timestamp <= TIMESTAMP '2025-01-01') FROM product_history)
SELECT source, column_name, newest,
       round(CAST(epoch_us(TIMESTAMP '2025-01-01') - epoch_us(newest) AS DOUBLE) / 3600000000, 2) AS hours_since,
       rows_last_day, epoch_us(TIMESTAMP '2025-01-01') - epoch_us(newest) > 48 * 3600000000 AS is_stale
FROM s
