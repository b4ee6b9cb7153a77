-- Every silver version of every line after three runs.
-- uses: runs.daily, line_states
SELECT * EXCLUDE (from_run, next_run) FROM line_states
