-- Each customer's revenue and its rank.
-- uses: sales
SELECT customer_id, sum(revenue)::DECIMAL(28, 2) AS lifetime_value,
    rank() OVER (ORDER BY sum(revenue) DESC) AS position
FROM sales
GROUP BY customer_id
