-- Every silver version of every customer after three runs.
-- uses: runs.daily, customer_states
SELECT * EXCLUDE (from_run, next_run) FROM customer_states
