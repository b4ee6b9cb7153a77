-- The number of orders on every day since trading began, days without any included.
-- uses: sold_orders
SELECT day::DATE AS full_date, count(order_id) AS order_count
FROM generate_series(DATE '2022-01-01', DATE '2025-07-31', INTERVAL 1 DAY) AS days(day)
LEFT JOIN sold_orders ON order_date = day
GROUP BY ALL
