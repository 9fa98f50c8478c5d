WITH h AS (SELECT DISTINCT * FROM product_history WHERE change_type IN ('insert', 'update_postimage', 'delete')),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY commit_version DESC, CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC) AS rn
      FROM h),
src AS (SELECT * FROM r WHERE rn = 1 AND change_type <> 'delete')
SELECT p.product_id, p.product_name, p.category, coalesce(s.unit_price, p.unit_price) AS unit_price,
       coalesce(s.stock_qty, p.stock_qty) AS stock_qty, p.reorder_level, p.is_discontinued, p.created_at
FROM products p LEFT JOIN src s USING (product_id)
UNION ALL
SELECT s.product_id, s.product_name, s.category, s.unit_price, s.stock_qty, 10, false, s.commit_timestamp
FROM src s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
