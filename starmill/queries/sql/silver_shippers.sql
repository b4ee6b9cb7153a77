-- Every silver version of every shipper after three runs.
-- uses: runs.daily, shipper_states
SELECT * EXCLUDE (from_run, next_run) FROM shipper_states
