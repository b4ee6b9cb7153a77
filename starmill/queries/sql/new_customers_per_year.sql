-- How many customers placed their first order in each year.
-- uses: sales
SELECT year, count(*) AS new_customers
FROM (SELECT min(year(order_date))::INT AS year FROM sales GROUP BY customer_id)
GROUP BY year
