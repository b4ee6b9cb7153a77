-- Every silver version of every order after three runs.
-- uses: runs.daily, order_states
SELECT * EXCLUDE (from_run, next_run) FROM order_states
