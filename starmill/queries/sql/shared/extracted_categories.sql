-- Each run's extract of src_categories, and which of its rows survive.
-- uses: ranked_categories
SELECT *, row_number() OVER (PARTITION BY run, category_id ORDER BY place) = 1 AS survives
FROM ranked_categories JOIN runs ON received_date < seen_before
