-- Surviving orders by known customer.
-- uses: order_survivors, customer_survivors
SELECT customer_id, company_name, count(*) AS order_count, max(order_date) AS last_order,
    if(last_order > DATE '2024-07-31', 'Active', 'Churned') AS churn_status
FROM order_survivors JOIN customer_survivors USING (customer_id)
WHERE order_date <= DATE '2025-07-31'
GROUP BY customer_id, company_name
