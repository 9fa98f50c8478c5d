WITH h AS (SELECT DISTINCT * FROM product_history),
c AS (SELECT max(commit_timestamp) - INTERVAL 168 HOUR AS cutoff FROM product_history),
older AS (SELECT h.*, row_number() OVER (PARTITION BY product_id
                      ORDER BY commit_version DESC, CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC) AS rn
          FROM h, c WHERE h.commit_timestamp <= c.cutoff AND change_type IN ('insert', 'update_postimage', 'delete'))
SELECT product_id, product_name, category, unit_price, stock_qty, change_type, commit_version, commit_timestamp
FROM h, c WHERE h.commit_timestamp >= c.cutoff
UNION ALL
SELECT product_id, product_name, category, unit_price, stock_qty, change_type, commit_version, commit_timestamp
FROM older, c WHERE rn = 1 AND change_type <> 'delete' AND commit_timestamp < c.cutoff
