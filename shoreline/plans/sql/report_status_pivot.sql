SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(trim(status)) = 'processing') AS processing,
       count(*) FILTER (WHERE lower(trim(status)) = 'shipped') AS shipped,
       count(*) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled
FROM shop_orders
WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY 1
