-- The price list of the start of the month, overwritten by the rows that have arrived since.
-- uses: ranked_products
SELECT product_id, product_name, unit_price
FROM ranked_products
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY received_date < DATE '2025-07-01', place
) = 1
