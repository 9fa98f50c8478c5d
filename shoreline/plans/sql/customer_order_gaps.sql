SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(order_id) OVER w AS prev_order_id,
       CAST(date_diff('day', CAST(lag(order_date) OVER w AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS gap_days
FROM shop_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
