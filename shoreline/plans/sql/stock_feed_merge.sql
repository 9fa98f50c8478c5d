WITH f AS (
  SELECT product_name, arg_max(stock_qty, (commit_version, stock_qty)) AS stock_qty
  FROM product_history
  WHERE change_type IN ('insert', 'update_postimage') AND commit_version BETWEEN 200 AND 239
  GROUP BY product_name)
SELECT p.product_id, p.product_name, coalesce(f.stock_qty, p.stock_qty) AS stock_qty, p.is_discontinued
FROM products p LEFT JOIN f USING (product_name)
WHERE f.product_name IS NOT NULL OR NOT p.is_discontinued
