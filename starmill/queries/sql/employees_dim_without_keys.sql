-- The employee dimension after three runs, but for its surrogate keys, whose order is free.
-- uses: runs.daily, employee_versions
SELECT * EXCLUDE (from_run, next_run) FROM employee_versions
UNION ALL BY NAME
SELECT 0 AS employee_id, 'NE' AS emp_name
