WITH h AS (SELECT DISTINCT * FROM product_history
           WHERE change_type IN ('insert', 'update_postimage', 'delete') AND commit_timestamp <= TIMESTAMP '2023-03-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY commit_version DESC, CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC) AS rn
      FROM h)
SELECT product_id, product_name, category, unit_price, stock_qty, commit_version
FROM r WHERE rn = 1 AND change_type <> 'delete'
