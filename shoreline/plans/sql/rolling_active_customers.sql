WITH o AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM shop_orders),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM o)
SELECT order_day, count(DISTINCT customer_id) AS active_customers
FROM c LEFT JOIN o ON day BETWEEN order_day - 29 AND order_day GROUP BY order_day
