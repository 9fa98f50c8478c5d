WITH h AS (SELECT DISTINCT * FROM product_history WHERE change_type IN ('insert', 'update_postimage', 'delete')),
top AS (SELECT max(commit_version) AS v FROM product_history),
ranked AS (
  SELECT h.*, row_number() OVER (PARTITION BY product_id ORDER BY commit_version DESC,
                                 CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC) AS rn
  FROM h WHERE commit_version <= 60),
old AS (SELECT * FROM ranked WHERE rn = 1 AND change_type <> 'delete'),
ranked_cur AS (
  SELECT h.*, row_number() OVER (PARTITION BY product_id ORDER BY commit_version DESC,
                                 CASE WHEN change_type = 'delete' THEN 0 ELSE 1 END DESC) AS rn
  FROM h),
cur AS (SELECT * FROM ranked_cur WHERE rn = 1 AND change_type <> 'delete'),
diff AS (
  SELECT o.product_id, o.product_name, o.category, o.unit_price, o.stock_qty, 'insert' AS change_type FROM old o
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.product_id = o.product_id)
  UNION ALL
  SELECT c.product_id, c.product_name, c.category, c.unit_price, c.stock_qty, 'delete' FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.product_id = c.product_id)
  UNION ALL
  SELECT c.product_id, c.product_name, c.category, c.unit_price, c.stock_qty, 'update_preimage'
  FROM cur c JOIN old o USING (product_id)
  WHERE c.product_name IS DISTINCT FROM o.product_name OR c.category IS DISTINCT FROM o.category
     OR c.unit_price IS DISTINCT FROM o.unit_price OR c.stock_qty IS DISTINCT FROM o.stock_qty
  UNION ALL
  SELECT o.product_id, o.product_name, o.category, o.unit_price, o.stock_qty, 'update_postimage'
  FROM cur c JOIN old o USING (product_id)
  WHERE c.product_name IS DISTINCT FROM o.product_name OR c.category IS DISTINCT FROM o.category
     OR c.unit_price IS DISTINCT FROM o.unit_price OR c.stock_qty IS DISTINCT FROM o.stock_qty)
SELECT diff.*, top.v + 1 AS commit_version FROM diff, top
