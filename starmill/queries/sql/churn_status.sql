-- Whether each customer has ordered in the last twelve months.
-- uses: sales
SELECT customer_id, max(order_date) AS last_order,
    if(last_order > DATE '2024-07-31', 'Active', 'Churned') AS churn_status
FROM sales
GROUP BY customer_id
