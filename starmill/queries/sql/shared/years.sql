-- Revenue per order year, numbered from the newest.
-- uses: sales
SELECT year, sum(revenue)::DECIMAL(28, 2) AS revenue,
    row_number() OVER (ORDER BY year DESC) AS row_num
FROM (SELECT year(order_date)::INT AS year, revenue FROM sales)
GROUP BY year
