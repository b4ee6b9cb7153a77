-- The master rows that today's extract lands: those last updated yesterday.
-- uses: runs.daily, extracted_customers, extracted_employees, extracted_products
-- uses: extracted_suppliers, extracted_shippers
SELECT 'customers' AS entity, customer_id::VARCHAR AS key_text, received_date
FROM extracted_customers WHERE run = 3
UNION ALL
SELECT 'employees' AS entity, employee_id::VARCHAR AS key_text, received_date
FROM extracted_employees WHERE run = 3
UNION ALL
SELECT 'products' AS entity, product_id::VARCHAR AS key_text, received_date
FROM extracted_products WHERE run = 3
UNION ALL
SELECT 'suppliers' AS entity, supplier_id::VARCHAR AS key_text, received_date
FROM extracted_suppliers WHERE run = 3
UNION ALL
SELECT 'shippers' AS entity, shipper_id::VARCHAR AS key_text, received_date
FROM extracted_shippers WHERE run = 3
