-- How many days before today each source last received a row.
SELECT entity, DATE '2025-07-31' AS as_of, (DATE '2025-07-31' - latest)::INT AS days_stale
FROM (
    SELECT 'orders', max(received_date) FROM src_orders
    UNION ALL SELECT 'order_details', max(received_date) FROM src_order_details
    UNION ALL SELECT 'customers', max(received_date) FROM src_customers
    UNION ALL SELECT 'employees', max(received_date) FROM src_employees
    UNION ALL SELECT 'products', max(received_date) FROM src_products
    UNION ALL SELECT 'suppliers', max(received_date) FROM src_suppliers
    UNION ALL SELECT 'shippers', max(received_date) FROM src_shippers
    UNION ALL SELECT 'categories', max(received_date) FROM src_categories
) AS sources(entity, latest)
