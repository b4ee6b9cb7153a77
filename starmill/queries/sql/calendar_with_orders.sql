-- The whole calendar dimension, with the number of orders placed on each day.
-- uses: sold_orders
SELECT (full_date - DATE '1936-12-31')::INT AS dwh_date_key, full_date,
    rpad(dayname(full_date), 9, ' ') AS week_day, ((day(full_date) + 6) // 7)::INT AS week_of_month,
    rpad(monthname(full_date), 9, ' ') AS month, quarter(full_date)::VARCHAR AS quarter,
    year(full_date)::INT AS year, count(order_id) AS order_count
FROM (
    SELECT moment::DATE AS full_date
    FROM generate_series(DATE '1937-01-01', DATE '2100-01-01', INTERVAL 1 DAY) AS days(moment)
)
LEFT JOIN sold_orders ON order_date = full_date
GROUP BY full_date
