-- How to address each employee. A missing title of courtesy leaves the rest intact.
-- uses: employee_survivors
SELECT employee_id, first_name || ' ' || last_name AS emp_name,
    coalesce(title_of_courtesy || ' ', '') || emp_name AS salutation
FROM employee_survivors
