-- The contact at every customer and supplier, under common column names.
-- uses: customer_survivors, supplier_survivors
SELECT 'customers' AS entity, customer_id AS key_text, company_name AS company,
    contact_name AS contact
FROM customer_survivors
UNION ALL
SELECT 'suppliers', supplier_id::VARCHAR, company_name, contact_name FROM supplier_survivors
