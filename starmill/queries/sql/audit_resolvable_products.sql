-- Products with a known category and a supplier with a country.
-- uses: known_products
SELECT product_id, product_name, category_id, supplier_id
FROM product_survivors
WHERE product_id IN (SELECT product_id FROM known_products WHERE matched_category IS NOT NULL)
