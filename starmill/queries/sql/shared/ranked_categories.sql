-- Every row of src_categories with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY category_id
    ORDER BY received_date DESC NULLS LAST, category_name DESC NULLS LAST,
        description DESC NULLS LAST, picture DESC NULLS LAST
) AS place
FROM src_categories
