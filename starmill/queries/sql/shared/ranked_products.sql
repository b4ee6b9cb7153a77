-- Every row of src_products with its place among the rows of its key, the greatest first.
SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY last_update DESC NULLS LAST, received_date DESC NULLS LAST,
        product_name DESC NULLS LAST, supplier_id DESC NULLS LAST, category_id DESC NULLS LAST,
        quantity_per_unit DESC NULLS LAST, unit_price DESC NULLS LAST,
        units_in_stock DESC NULLS LAST, units_on_order DESC NULLS LAST,
        reorder_level DESC NULLS LAST, discontinued DESC NULLS LAST
) AS place
FROM src_products
