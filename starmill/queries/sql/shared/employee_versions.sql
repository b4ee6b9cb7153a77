-- The versions of the employee dimension. One is current from its run until before its next_run.
-- uses: employee_states, country_spellings
WITH members AS (
    SELECT runs.run, runs.run_date, valid_from AS first_valid, employee_id,
        first_name || ' ' || last_name AS emp_name, title,
        CAST(birth_date - DATE '1936-12-31' AS INT) AS birth_date,
        CAST(hire_date - DATE '1936-12-31' AS INT) AS hire_date, address, city, country_name,
        region, postal_code, home_phone AS phone, extension, coalesce(reports_to, 0) AS manager
    FROM employee_states s
    JOIN runs ON run >= s.from_run AND run < s.next_run
    JOIN country_spellings ON country_identity = upper(country)
    WHERE s.birth_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
        AND s.hire_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
), news AS (
    SELECT *, row(emp_name, title, birth_date, hire_date, address, city, country_name, region,
        postal_code, phone, extension, manager) AS content
    FROM members
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY employee_id ORDER BY run)
)
SELECT * EXCLUDE (run, run_date, first_valid, content),
    CASE WHEN lag(run) OVER by_run IS NULL THEN first_valid ELSE run_date END AS valid_from,
    coalesce(lead(run_date) OVER by_run - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER by_run IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER by_run AS next_run
FROM news
WINDOW by_run AS (PARTITION BY employee_id ORDER BY run)
