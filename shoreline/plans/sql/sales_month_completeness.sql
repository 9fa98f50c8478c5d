WITH v AS (
  SELECT sales_id, TRY_CAST(trim(sales_amount) AS DECIMAL(12,2)) AS amount, try_strptime(sales_date, '%Y-%m-%d') AS day, loaded_at
  FROM sales_feed
  WHERE regexp_full_match(trim(sales_amount), '[0-9]+(\.[0-9]{1,2})?') AND regexp_full_match(sales_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
c AS (SELECT amount, date_trunc('month', day)::DATE AS m, loaded_at FROM v WHERE amount > 0 AND day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) = 1),
t AS (SELECT m, sum(amount) AS total, greatest(0, date_diff('month', m, (SELECT max(loaded_at) FROM c))) AS last FROM c GROUP BY m),
g AS (SELECT m, total, unnest(range(0, last + 1)) AS k FROM t)
SELECT strftime(m, '%Y-%m') AS sales_month, CAST(k AS INTEGER) AS months_later, CAST(coalesce(sum(amount) FILTER (loaded_at < m + to_months(CAST(k + 1 AS INTEGER))), 0) AS DECIMAL(20,2)) AS revenue_known,
  CAST(round(100 * coalesce(sum(amount) FILTER (loaded_at < m + to_months(CAST(k + 1 AS INTEGER))), 0)::DOUBLE / total::DOUBLE, 2) AS DECIMAL(5,2)) AS known_pct
FROM g JOIN c USING (m) GROUP BY m, total, k
