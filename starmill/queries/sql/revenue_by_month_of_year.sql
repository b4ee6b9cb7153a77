-- Orders and revenue by the name of the month, over all years.
-- uses: sales
SELECT rpad(monthname(order_date), 9, ' ') AS month,
    count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
