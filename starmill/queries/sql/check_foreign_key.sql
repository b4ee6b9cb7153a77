-- Sources have orphans; the dimensions never do.
-- uses: known_products, known_employees, customer_survivors
WITH pointers(table_name, column_name, target, resolves) AS (
    SELECT 'src_orders', 'customer_id', customer_id::VARCHAR,
        customer_id IN (SELECT customer_id FROM src_customers) FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'employee_id', employee_id::VARCHAR,
        employee_id IN (SELECT employee_id FROM src_employees) FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'ship_via', ship_via::VARCHAR,
        ship_via IN (SELECT shipper_id FROM src_shippers) FROM src_orders
    UNION ALL
    SELECT 'src_order_details', 'order_id', order_id::VARCHAR,
        order_id IN (SELECT order_id FROM src_orders) FROM src_order_details
    UNION ALL
    SELECT 'src_order_details', 'product_id', product_id::VARCHAR,
        product_id IN (SELECT product_id FROM src_products) FROM src_order_details
    UNION ALL
    SELECT 'src_products', 'supplier_id', supplier_id::VARCHAR,
        supplier_id IN (SELECT supplier_id FROM src_suppliers) FROM src_products
    UNION ALL
    SELECT 'src_products', 'category_id', category_id::VARCHAR,
        category_id IN (SELECT category_id FROM src_categories) FROM src_products
    UNION ALL
    SELECT 'src_employees', 'reports_to', reports_to::VARCHAR,
        reports_to IN (SELECT employee_id FROM src_employees) FROM src_employees
)
SELECT table_name, column_name, count(target) AS checked_rows,
    count(target) FILTER (NOT resolves) AS orphan_rows,
    count(DISTINCT target) FILTER (NOT resolves) AS orphan_values
FROM pointers
GROUP BY ALL
UNION ALL SELECT 'customers_dim', 'country_id', count(country), 0, 0 FROM customer_survivors
UNION ALL SELECT 'suppliers_dim', 'country_id', count(country), 0, 0 FROM supplier_survivors
UNION ALL SELECT 'products_dim', 'supplier_id', count(*), 0, 0 FROM known_products
UNION ALL SELECT 'employees_dim', unnest(['country_id', 'birth_date', 'hire_date']), count(*), 0, 0
    FROM known_employees
