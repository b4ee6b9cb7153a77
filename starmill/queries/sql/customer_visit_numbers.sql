-- Each customer's order days numbered from their first. A customer has at most one row a day.
-- uses: sales
SELECT DISTINCT customer_id, order_date,
    dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date)::INT AS visit
FROM sales
