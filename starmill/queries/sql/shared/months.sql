-- Revenue per order month, numbered from the newest.
-- uses: sales
SELECT month, sum(revenue)::DECIMAL(28, 2) AS revenue,
    row_number() OVER (ORDER BY month DESC)::INT AS row_num
FROM (SELECT date_trunc('month', order_date)::DATE AS month, revenue FROM sales)
GROUP BY month
