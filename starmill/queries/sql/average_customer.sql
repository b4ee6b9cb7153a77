-- The mean number of lines and of days since the last order, over all customers with orders.
-- uses: sales
SELECT avg(lines) AS mean_lines, avg(silence) AS mean_days_silent
FROM (
    SELECT count(*) AS lines, DATE '2025-07-31' - max(order_date) AS silence
    FROM sales GROUP BY customer_id
)
