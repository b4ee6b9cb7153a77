-- The shipper dimension after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, shipper_versions
SELECT * EXCLUDE (from_run, next_run) FROM shipper_versions
