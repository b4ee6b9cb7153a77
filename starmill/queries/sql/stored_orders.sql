-- The silver orders of one full load, read back whole.
-- uses: runs.full, order_states
SELECT * EXCLUDE (from_run, next_run) FROM order_states
