-- The entries that three runs append to the rejection log of the products.
-- uses: runs.daily, extracted_products
SELECT run_date, product_id, product_name, supplier_id, category_id,
    'Duplicated Product' AS rejection_reason
FROM extracted_products
WHERE NOT survives
