-- Revenue by the country of the customer's version on the order date and of their last one.
-- uses: sales, customer_history
SELECT upper(was.country) AS country_then, upper(now.country) AS country_now,
    count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales s
JOIN customer_history now ON now.customer_id = s.customer_id AND now.valid_flag
LEFT JOIN customer_history was
    ON was.customer_id = s.customer_id AND order_date BETWEEN was.valid_from AND was.valid_to
GROUP BY ALL
