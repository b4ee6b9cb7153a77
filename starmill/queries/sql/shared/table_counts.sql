-- The rows of all 33 tables after each run. A row is stored from one run until before another, and
-- current until before a third.
-- uses: log_entries, fact_versions
WITH stored(layer, table_name, from_run, gone_run, closed_run, revenue) AS (
    SELECT 'bronze', 'orders', run, run + 1, 99, NULL FROM extracted_orders
    UNION ALL SELECT 'bronze', 'order_details', run, run + 1, 99, NULL FROM extracted_order_details
    UNION ALL SELECT 'bronze', 'customers', run, run + 1, 99, NULL FROM extracted_customers
    UNION ALL SELECT 'bronze', 'employees', run, run + 1, 99, NULL FROM extracted_employees
    UNION ALL SELECT 'bronze', 'products', run, run + 1, 99, NULL FROM extracted_products
    UNION ALL SELECT 'bronze', 'suppliers', run, run + 1, 99, NULL FROM extracted_suppliers
    UNION ALL SELECT 'bronze', 'shippers', run, run + 1, 99, NULL FROM extracted_shippers
    UNION ALL SELECT 'bronze', 'categories', run, run + 1, 99, NULL FROM extracted_categories
    UNION ALL SELECT 'rejects', entity, run, 99, 99, NULL FROM log_entries
    UNION ALL SELECT 'silver', 'orders', from_run, 99, next_run, NULL FROM order_states
    UNION ALL SELECT 'silver', 'order_details', from_run, 99, next_run, NULL FROM line_states
    UNION ALL SELECT 'silver', 'customers', from_run, 99, next_run, NULL FROM customer_states
    UNION ALL SELECT 'silver', 'employees', from_run, 99, next_run, NULL FROM employee_states
    UNION ALL SELECT 'silver', 'products', from_run, 99, next_run, NULL FROM product_states
    UNION ALL SELECT 'silver', 'suppliers', from_run, 99, next_run, NULL FROM supplier_states
    UNION ALL SELECT 'silver', 'shippers', from_run, 99, next_run, NULL FROM shipper_states
    UNION ALL SELECT 'silver', 'categories', run, run + 1, 99, NULL
        FROM extracted_categories WHERE survives
    UNION ALL SELECT 'gold', 'customers_dim', from_run, 99, next_run, NULL FROM customer_versions
    UNION ALL SELECT 'gold', 'suppliers_dim', from_run, 99, next_run, NULL FROM supplier_versions
    UNION ALL SELECT 'gold', 'employees_dim', from_run, 99, next_run, NULL FROM employee_versions
    UNION ALL SELECT 'gold', 'shippers_dim', from_run, 99, next_run, NULL FROM shipper_versions
    UNION ALL SELECT 'gold', 'products_dim', from_run, 99, next_run, NULL FROM product_versions
    UNION ALL SELECT 'gold', unnest(['employees_dim', 'products_dim']), 1, 99, 0, NULL
    UNION ALL SELECT 'gold', 'country_dim', country_run, 99, 99, NULL FROM country_spellings
    UNION ALL SELECT 'gold', 'date_dim', 1, 99, 99, NULL
        FROM generate_series(DATE '1937-01-01', DATE '2100-01-01', INTERVAL 1 DAY)
    UNION ALL SELECT 'gold', 'custsegment_dim', min(from_run), 99, 99, NULL
        FROM fact_versions GROUP BY customer_id
    UNION ALL SELECT 'gold', 'orders_fact', from_run, 99, next_run, revenue FROM fact_versions
), entities AS (
    SELECT unnest(['orders', 'order_details', 'customers', 'employees', 'products', 'suppliers',
        'shippers', 'categories']) AS table_name
), listed AS (
    SELECT unnest(['bronze', 'rejects', 'silver']) AS layer, table_name FROM entities
    UNION ALL
    SELECT 'gold', unnest(['country_dim', 'date_dim', 'customers_dim', 'employees_dim',
        'suppliers_dim', 'products_dim', 'shippers_dim', 'custsegment_dim', 'orders_fact'])
), tallied AS (
    SELECT layer, table_name, from_run, gone_run, closed_run, count(*) AS n, sum(revenue) AS amount
    FROM stored GROUP BY ALL
)
SELECT run_date, layer, table_name,
    coalesce(sum(n) FILTER (run >= from_run AND run < gone_run), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (run >= from_run AND run < least(gone_run, closed_run)), 0)::BIGINT
        AS current_rows,
    CASE WHEN table_name = 'orders_fact'
        THEN coalesce(sum(amount) FILTER (run >= from_run AND run < closed_run), 0)
    END::DECIMAL(28, 2) AS revenue
FROM listed LEFT JOIN tallied USING (layer, table_name), runs
GROUP BY run_date, layer, table_name
