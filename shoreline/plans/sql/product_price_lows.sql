WITH h AS (
  SELECT DISTINCT product_id, commit_version, change_type, commit_timestamp, unit_price FROM product_history
  WHERE change_type IN ('insert', 'update_postimage')),
s AS (
  SELECT *, lag(unit_price) OVER o AS old_price, min(unit_price) OVER o AS lowest_price, max(unit_price) OVER o AS highest_price,
    min(unit_price) OVER (PARTITION BY product_id ORDER BY commit_version, change_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low_before
  FROM h WINDOW o AS (PARTITION BY product_id ORDER BY commit_version, change_type))
SELECT product_id, commit_version, change_type, commit_timestamp, old_price, unit_price, lowest_price, highest_price,
  coalesce(unit_price < low_before, false) AS is_new_low
FROM s WHERE old_price IS NULL OR unit_price <> old_price
