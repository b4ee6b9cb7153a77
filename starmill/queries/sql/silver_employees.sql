-- Every silver version of every employee after three runs.
-- uses: runs.daily, employee_states
SELECT * EXCLUDE (from_run, next_run) FROM employee_states
