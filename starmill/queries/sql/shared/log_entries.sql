-- The entity and reason of every entry that each run adds to the rejection logs.
-- uses: extracted_orders, extracted_order_details, extracted_customers, extracted_employees
-- uses: extracted_products, extracted_suppliers, extracted_shippers, extracted_categories
SELECT run, 'orders' AS entity,
    CASE WHEN NOT survives THEN 'Duplicated Order'
        WHEN order_date > run_date THEN 'Invalid future date'
        ELSE 'Uncompleted Order' END AS rejection_reason
FROM extracted_orders
WHERE NOT survives OR order_date > run_date OR shipped_date IS NULL
UNION ALL
SELECT run, 'order_details', 'Duplicated Order' FROM extracted_order_details WHERE NOT survives
UNION ALL
SELECT run, 'customers', 'Duplicated Customer' FROM extracted_customers WHERE NOT survives
UNION ALL
SELECT run, 'employees', 'Duplicated Employee' FROM extracted_employees WHERE NOT survives
UNION ALL
SELECT run, 'products', 'Duplicated Product' FROM extracted_products WHERE NOT survives
UNION ALL
SELECT run, 'suppliers', 'Duplicated Supplier' FROM extracted_suppliers WHERE NOT survives
UNION ALL
SELECT run, 'shippers', 'Duplicated Shipper' FROM extracted_shippers WHERE NOT survives
UNION ALL
SELECT run, 'categories', 'Duplicated Category' FROM extracted_categories WHERE NOT survives
