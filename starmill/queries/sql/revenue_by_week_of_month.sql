-- Orders and revenue by the week of the month, over all months.
-- uses: sales
SELECT ((day(order_date) + 6) // 7)::INT AS week_of_month,
    count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
