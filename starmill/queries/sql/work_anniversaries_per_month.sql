-- How many employees were hired in each month of the year.
-- uses: employee_survivors
SELECT strftime(hire_date, '%m') AS month_number, count(*) AS employees
FROM employee_survivors
WHERE hire_date IS NOT NULL
GROUP BY ALL
