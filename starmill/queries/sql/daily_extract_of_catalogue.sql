-- What bronze holds after three runs: all the categories once, but only changed products.
-- uses: runs.daily, extracted_categories, extracted_products
SELECT category_id, category_name, received_date,
    (SELECT count(*) FROM extracted_products p WHERE p.run = 3 AND p.category_id = c.category_id)
        AS product_changes
FROM extracted_categories c
WHERE run = 3
