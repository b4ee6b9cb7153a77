-- The fact of one load of all rows, in natural values.
-- uses: priced_lines, known_products, known_employees, known_countries, shipper_survivors
SELECT o.order_id, l.product_id AS source_product_id, customer_id,
    coalesce(e.employee_id, 0) AS employee_id, ship_via AS shipper_id,
    coalesce(p.product_id, 0) AS product_id, country_name, order_date, required_date,
    CASE WHEN o.shipped_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
        THEN o.shipped_date ELSE DATE '2099-12-31' END AS shipped_date,
    freight AS shipping_cost,
    coalesce(unit_price, 0)::DECIMAL(12, 2) AS unit_price,
    coalesce(quantity, 0) AS quantity,
    coalesce(discount, 0)::DECIMAL(5, 4) AS discount,
    coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue,
    CASE WHEN coalesce(o.shipped_date, DATE '2099-12-31') <= required_date THEN 'On Time'
        WHEN o.shipped_date <> DATE '2099-12-31' THEN 'Delayed'
        ELSE 'Not Delivered' END AS delivery_status
FROM order_survivors o
LEFT JOIN priced_lines l ON l.order_id = o.order_id
LEFT JOIN known_products p ON p.product_id = l.product_id
LEFT JOIN known_employees e ON e.employee_id = o.employee_id
LEFT JOIN known_countries ON country_identity = upper(ship_country)
WHERE order_date BETWEEN DATE '1937-01-01' AND DATE '2025-07-31'
    AND required_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
    AND ship_via IN (SELECT shipper_id FROM shipper_survivors)
    AND customer_id IN (SELECT customer_id FROM customer_survivors WHERE country IS NOT NULL)
