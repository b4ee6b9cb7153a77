-- Surviving lines by the date of their surviving order.
-- uses: order_survivors, priced_lines
SELECT order_date, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM priced_lines JOIN order_survivors USING (order_id)
WHERE order_date <= DATE '2025-07-31'
GROUP BY order_date
