-- The products that one full load puts in the dimension.
-- uses: product_survivors, supplier_survivors, category_survivors
SELECT product_id, product_name, coalesce(category_name, 'No Category') AS category_name,
    c.category_id AS matched_category
FROM product_survivors p LEFT JOIN category_survivors c ON c.category_id = p.category_id
WHERE supplier_id IN (SELECT supplier_id FROM supplier_survivors WHERE country IS NOT NULL)
