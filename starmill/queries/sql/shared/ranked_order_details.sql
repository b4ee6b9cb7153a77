-- Every row of src_order_details with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY received_date DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
        discount DESC NULLS LAST
) AS place
FROM src_order_details
