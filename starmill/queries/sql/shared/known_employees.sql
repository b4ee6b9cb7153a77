-- The employees that one full load puts in the dimension.
-- uses: employee_survivors
SELECT employee_id
FROM employee_survivors
WHERE country IS NOT NULL
    AND birth_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
    AND hire_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
