-- The stored categories after each run. Every extract holds all the rows of the one before.
-- uses: runs.daily, extracted_categories
SELECT run_date, category_id, category_name, description, picture
FROM extracted_categories
WHERE survives
