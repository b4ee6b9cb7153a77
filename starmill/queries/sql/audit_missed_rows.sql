-- Undated and late rows per entity and month received.
-- uses: dated_lines
SELECT entity, date_trunc('month', received)::DATE AS received_month, count(*) AS row_count,
    count(*) - count(changed) AS undated_rows, count(*) FILTER (received > changed) AS late_rows,
    (max(received - changed) FILTER (received > changed))::INT AS max_days_late
FROM (
    SELECT 'orders', received_date, order_date FROM src_orders
    UNION ALL SELECT 'order_details', received_date, order_date FROM dated_lines
    UNION ALL SELECT 'customers', received_date, last_update FROM src_customers
    UNION ALL SELECT 'employees', received_date, last_update FROM src_employees
    UNION ALL SELECT 'products', received_date, last_update FROM src_products
    UNION ALL SELECT 'suppliers', received_date, last_update FROM src_suppliers
    UNION ALL SELECT 'shippers', received_date, last_update FROM src_shippers
) AS dated(entity, received, changed)
GROUP BY ALL
