-- The names in the employee dimension after three runs. The unknown member is there once.
-- uses: runs.daily, employee_versions
SELECT employee_id, emp_name, valid_flag FROM employee_versions WHERE valid_flag
UNION ALL
SELECT 0, 'NE', NULL
