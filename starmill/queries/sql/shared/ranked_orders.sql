-- Every row of src_orders with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC NULLS LAST, received_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, employee_id DESC NULLS LAST, required_date DESC NULLS LAST,
        shipped_date DESC NULLS LAST, ship_via DESC NULLS LAST, freight DESC NULLS LAST,
        ship_name DESC NULLS LAST, ship_address DESC NULLS LAST, ship_city DESC NULLS LAST,
        ship_region DESC NULLS LAST, ship_postal_code DESC NULLS LAST, ship_country DESC NULLS LAST
) AS place
FROM src_orders
