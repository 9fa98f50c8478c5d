SELECT customer_id,
       arg_min(order_id, (order_date, order_id)) AS first_order_id, min(order_date) AS first_order_date,
       arg_max(order_id, (order_date, order_id)) AS last_order_id, max(order_date) AS last_order_date,
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS INTEGER) AS span_days,
       count(*) AS order_count
FROM shop_orders GROUP BY customer_id
