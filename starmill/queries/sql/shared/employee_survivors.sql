-- The row that stands for each employee.
-- uses: ranked_employees
SELECT * EXCLUDE (place) FROM ranked_employees WHERE place = 1
