-- The fact after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, fact_versions
SELECT * EXCLUDE (from_run, next_run, dimension_versions) FROM fact_versions
