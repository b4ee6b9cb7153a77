-- Each employee paired with themselves and with everyone above them.
-- uses: employee_survivors
WITH RECURSIVE reached(employee_id, superior, next_up) AS (
    SELECT employee_id, employee_id, reports_to FROM employee_survivors
    UNION
    SELECT reached.employee_id, e.employee_id, e.reports_to
    FROM reached JOIN employee_survivors e ON e.employee_id = next_up
)
SELECT * FROM reached
