-- Orders and revenue by the day of the week on which they were placed.
-- uses: sales
SELECT rpad(dayname(order_date), 9, ' ') AS week_day,
    count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
