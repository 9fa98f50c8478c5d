WITH b AS (
  SELECT o.order_id, o.customer_id, o.order_date, list_sort(list_distinct(list(l.product_id))) AS now
  FROM shop_orders o JOIN order_lines l USING (order_id) GROUP BY ALL),
s AS (
  SELECT *, lag(order_id) OVER w AS prev_order_id, coalesce(lag(now) OVER w, []) AS before
  FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
SELECT order_id, customer_id, prev_order_id, list_filter(now, lambda x: list_contains(before, x)) AS bought_again,
  list_filter(now, lambda x: NOT list_contains(before, x)) AS added, list_filter(before, lambda x: NOT list_contains(now, x)) AS left_out
FROM s
