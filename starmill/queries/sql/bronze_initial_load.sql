-- A profile of each source as it lands in bronze.
-- uses: dated_lines
SELECT * FROM (
    SELECT 'orders', count(*), count(DISTINCT whole), count(DISTINCT (order_id)),
        min(order_date), max(order_date) FROM src_orders whole
    UNION ALL
    SELECT 'order_details', count(*), count(DISTINCT whole), count(DISTINCT (order_id, product_id)),
        min(order_date), max(order_date) FROM dated_lines whole
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT whole), count(DISTINCT (customer_id)),
        min(last_update), max(last_update) FROM src_customers whole
    UNION ALL
    SELECT 'employees', count(*), count(DISTINCT whole), count(DISTINCT (employee_id)),
        min(last_update), max(last_update) FROM src_employees whole
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT whole), count(DISTINCT (product_id)),
        min(last_update), max(last_update) FROM src_products whole
    UNION ALL
    SELECT 'suppliers', count(*), count(DISTINCT whole), count(DISTINCT (supplier_id)),
        min(last_update), max(last_update) FROM src_suppliers whole
    UNION ALL
    SELECT 'shippers', count(*), count(DISTINCT whole), count(DISTINCT (shipper_id)),
        min(last_update), max(last_update) FROM src_shippers whole
    UNION ALL
    SELECT 'categories', count(*), count(DISTINCT whole), count(DISTINCT (category_id)),
        NULL, NULL FROM src_categories whole
) AS profile(entity, row_count, distinct_rows, key_count, first_change, last_change)
