-- The rows that each run writes to bronze, silver and the dimensions, in the columns of them all.
-- uses: log_entries, fact_versions
SELECT 'bronze' AS layer, run AS from_run, * FROM (
    SELECT 'orders' AS table_name, * FROM extracted_orders
    UNION ALL BY NAME SELECT 'order_details' AS table_name, * FROM extracted_order_details
    UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM extracted_customers
    UNION ALL BY NAME SELECT 'employees' AS table_name, * FROM extracted_employees
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM extracted_products
    UNION ALL BY NAME SELECT 'suppliers' AS table_name, * FROM extracted_suppliers
    UNION ALL BY NAME SELECT 'shippers' AS table_name, * FROM extracted_shippers
    UNION ALL BY NAME SELECT 'categories' AS table_name, * FROM extracted_categories
)
UNION ALL BY NAME
SELECT 'silver' AS layer, * FROM (
    SELECT 'orders' AS table_name, * FROM order_states
    UNION ALL BY NAME SELECT 'order_details' AS table_name, * FROM line_states
    UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM customer_states
    UNION ALL BY NAME SELECT 'employees' AS table_name, * FROM employee_states
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_states
    UNION ALL BY NAME SELECT 'suppliers' AS table_name, * FROM supplier_states
    UNION ALL BY NAME SELECT 'shippers' AS table_name, * FROM shipper_states
    UNION ALL BY NAME SELECT 'categories' AS table_name, run AS from_run, *
        FROM extracted_categories WHERE survives
)
UNION ALL BY NAME
SELECT 'gold' AS layer, * EXCLUDE (country_name) FROM (
    SELECT 'customers_dim' AS table_name, * FROM customer_versions
    UNION ALL BY NAME SELECT 'employees_dim' AS table_name, * EXCLUDE (birth_date, hire_date)
        FROM employee_versions
    UNION ALL BY NAME SELECT 'suppliers_dim' AS table_name, * FROM supplier_versions
    UNION ALL BY NAME SELECT 'products_dim' AS table_name, * FROM product_versions
    UNION ALL BY NAME SELECT 'shippers_dim' AS table_name, * FROM shipper_versions
)
UNION ALL BY NAME
SELECT 'gold' AS layer, 'country_dim' AS table_name, country_run AS from_run, country_name
FROM country_spellings
UNION ALL BY NAME
SELECT DISTINCT 'gold' AS layer, 'custsegment_dim' AS table_name, run AS from_run,
    customer_id AS customerid
FROM fact_versions JOIN runs ON run >= from_run AND run < next_run
