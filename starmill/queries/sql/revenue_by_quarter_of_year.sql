-- Orders and revenue by quarter, over all years.
-- uses: sales
SELECT quarter(order_date)::VARCHAR AS quarter,
    count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
