-- The silver versions of each employee. One is current from its run until before its next_run.
-- uses: extracted_employees
WITH sent AS (
    SELECT * REPLACE (
        coalesce(region, 'NA') AS region
    ), coalesce(last_update, hire_date) AS valid_from
    FROM extracted_employees
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, last_name, first_name, title, title_of_courtesy, birth_date,
        hire_date, address, city, region, postal_code, country, home_phone, extension, photo,
        notes, reports_to, photo_path) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY employee_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY employee_id ORDER BY run)
)
SELECT employee_id, last_name, first_name, title, title_of_courtesy, birth_date, hire_date,
    address, city, region, postal_code, country, home_phone, extension, photo, notes, reports_to,
    photo_path, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY employee_id ORDER BY run)
