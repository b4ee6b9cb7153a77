-- The row that stands for each category.
-- uses: ranked_categories
SELECT * EXCLUDE (place) FROM ranked_categories WHERE place = 1
