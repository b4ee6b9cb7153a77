-- The product dimension after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, product_versions
SELECT * EXCLUDE (from_run, next_run) FROM product_versions
UNION ALL BY NAME
SELECT 0 AS product_id, 'NP' AS product_name
