-- Every row of src_employees with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY employee_id
    ORDER BY last_update DESC NULLS LAST, received_date DESC NULLS LAST, last_name DESC NULLS LAST,
        first_name DESC NULLS LAST, title DESC NULLS LAST, title_of_courtesy DESC NULLS LAST,
        birth_date DESC NULLS LAST, hire_date DESC NULLS LAST, address DESC NULLS LAST,
        city DESC NULLS LAST, region DESC NULLS LAST, postal_code DESC NULLS LAST,
        country DESC NULLS LAST, home_phone DESC NULLS LAST, extension DESC NULLS LAST,
        photo DESC NULLS LAST, notes DESC NULLS LAST, reports_to DESC NULLS LAST,
        photo_path DESC NULLS LAST
) AS place
FROM src_employees
