-- Every silver version of every supplier after three runs.
-- uses: runs.daily, supplier_states
SELECT * EXCLUDE (from_run, next_run) FROM supplier_states
