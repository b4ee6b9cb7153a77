-- The row that stands for each product.
-- uses: ranked_products
SELECT * EXCLUDE (place) FROM ranked_products WHERE place = 1
