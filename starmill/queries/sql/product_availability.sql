-- Whether each product is discontinued, in stock, on its way or sold out; null if not known.
-- uses: product_survivors
SELECT product_id,
    CASE WHEN discontinued = 1 THEN 'discontinued'
        WHEN units_in_stock > 0 THEN 'in stock'
        WHEN units_on_order > 0 THEN 'on order'
        WHEN units_in_stock IS NOT NULL THEN 'sold out' END AS availability
FROM product_survivors
