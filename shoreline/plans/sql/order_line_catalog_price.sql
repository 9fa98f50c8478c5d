WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, unit_price FROM order_lines),
h AS (SELECT DISTINCT * FROM product_history WHERE change_type <> 'update_preimage'),
s AS (
  SELECT l.order_item_id, l.order_id, l.product_id, o.order_date, l.unit_price,
    (SELECT {'d': h.change_type = 'delete', 'p': h.unit_price, 'v': h.commit_version} FROM h
     WHERE h.product_id = l.product_id AND h.commit_timestamp <= o.order_date
     ORDER BY h.commit_version DESC, h.change_type = 'delete' LIMIT 1) AS c
  FROM l JOIN shop_orders o USING (order_id))
SELECT order_item_id, order_id, product_id, order_date, unit_price, CASE WHEN NOT c.d THEN c.p END AS catalog_price,
  CASE WHEN NOT c.d THEN c.v END AS catalog_version, CAST(unit_price - CASE WHEN NOT c.d THEN c.p END AS DECIMAL(11,2)) AS price_gap
FROM s
