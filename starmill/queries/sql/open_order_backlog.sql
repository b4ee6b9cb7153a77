-- Every day joined to the orders that were open on it.
-- uses: sold_orders
SELECT full_date, count(order_id) AS open_orders,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS open_revenue,
    count(*) FILTER (required_date < full_date) AS overdue_orders
FROM (
    SELECT day::DATE AS full_date
    FROM generate_series(DATE '2022-01-01', DATE '2025-07-31', INTERVAL 1 DAY) AS days(day)
)
LEFT JOIN sold_orders ON order_date <= full_date AND full_date < shipped_date
GROUP BY full_date
