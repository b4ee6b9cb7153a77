-- Every row of src_shippers with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY shipper_id
    ORDER BY last_update DESC NULLS LAST, received_date DESC NULLS LAST,
        company_name DESC NULLS LAST, phone DESC NULLS LAST
) AS place
FROM src_shippers
