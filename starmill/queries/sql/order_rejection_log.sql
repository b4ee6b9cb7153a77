-- The log entries of one run over all orders.
-- uses: ranked_orders
SELECT order_id, customer_id, employee_id, order_date, shipped_date,
    CASE WHEN place > 1 THEN 'Duplicated Order'
        WHEN order_date > DATE '2025-07-31' THEN 'Invalid future date'
        WHEN shipped_date IS NULL THEN 'Uncompleted Order' END AS rejection_reason,
    TIMESTAMP '2025-07-31 00:00:00' AS rejection_timestamp
FROM ranked_orders
WHERE rejection_reason IS NOT NULL
