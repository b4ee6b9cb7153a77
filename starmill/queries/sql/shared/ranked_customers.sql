-- Every row of src_customers with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY last_update DESC NULLS LAST, received_date DESC NULLS LAST,
        company_name DESC NULLS LAST, contact_name DESC NULLS LAST, contact_title DESC NULLS LAST,
        address DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST,
        postal_code DESC NULLS LAST, country DESC NULLS LAST, phone DESC NULLS LAST,
        fax DESC NULLS LAST
) AS place
FROM src_customers
