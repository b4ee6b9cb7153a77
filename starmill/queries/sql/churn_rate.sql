-- Churned customers as a percentage of all current ones.
-- uses: sales
SELECT count(*) FILTER (last_order <= DATE '2024-07-31') AS churned_customers,
    count(*) AS current_customers,
    concat(((20000 * churned_customers + count(*)) // nullif(2 * count(*), 0)) * 0.01, '%')
        AS churn_rate_percentage
FROM customer_survivors
LEFT JOIN (SELECT customer_id, max(order_date) AS last_order FROM sales GROUP BY ALL)
    USING (customer_id)
WHERE country IS NOT NULL
