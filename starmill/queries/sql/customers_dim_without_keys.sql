-- The customer dimension after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, customer_versions
SELECT * EXCLUDE (from_run, next_run) FROM customer_versions
