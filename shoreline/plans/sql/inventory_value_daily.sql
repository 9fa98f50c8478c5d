WITH h AS (SELECT DISTINCT * FROM product_history),
c AS (SELECT CAST(unnest(generate_series(min(commit_timestamp)::DATE, max(commit_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS stock_day FROM h),
s AS (
  SELECT stock_day, h.*, row_number() OVER (PARTITION BY stock_day, product_id ORDER BY commit_version DESC, change_type = 'delete') AS rn
  FROM c JOIN h ON commit_timestamp < stock_day + 1 AND change_type <> 'update_preimage')
SELECT stock_day, category, count(*) AS products, CAST(sum(stock_qty) AS BIGINT) AS units,
  CAST(sum(stock_qty * unit_price) AS DECIMAL(24,2)) AS stock_value
FROM s WHERE rn = 1 AND change_type <> 'delete' GROUP BY stock_day, category
