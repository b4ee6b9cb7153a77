-- The rows and keys of each run's extracts.
-- uses: runs.daily, extracted_orders, extracted_order_details, extracted_customers
-- uses: extracted_employees, extracted_products, extracted_suppliers, extracted_shippers
-- uses: extracted_categories
SELECT run_date, 'orders' AS entity, count(place) AS row_count,
    count(DISTINCT order_id) AS key_count
FROM runs LEFT JOIN extracted_orders USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'order_details' AS entity, count(place) AS row_count,
    count(DISTINCT order_id || '/' || product_id) AS key_count
FROM runs LEFT JOIN extracted_order_details USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'customers' AS entity, count(place) AS row_count,
    count(DISTINCT customer_id) AS key_count
FROM runs LEFT JOIN extracted_customers USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'employees' AS entity, count(place) AS row_count,
    count(DISTINCT employee_id) AS key_count
FROM runs LEFT JOIN extracted_employees USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'products' AS entity, count(place) AS row_count,
    count(DISTINCT product_id) AS key_count
FROM runs LEFT JOIN extracted_products USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'suppliers' AS entity, count(place) AS row_count,
    count(DISTINCT supplier_id) AS key_count
FROM runs LEFT JOIN extracted_suppliers USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'shippers' AS entity, count(place) AS row_count,
    count(DISTINCT shipper_id) AS key_count
FROM runs LEFT JOIN extracted_shippers USING (run_date) GROUP BY run_date
UNION ALL
SELECT run_date, 'categories' AS entity, count(place) AS row_count,
    count(DISTINCT category_id) AS key_count
FROM runs LEFT JOIN extracted_categories USING (run_date) GROUP BY run_date
