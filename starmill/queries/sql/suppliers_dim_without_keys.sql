-- The supplier dimension after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, supplier_versions
SELECT * EXCLUDE (from_run, next_run) FROM supplier_versions
