-- The fact as fresh loads saw it half a year ago, at the start of this month and today.
-- uses: ranked_orders, ranked_order_details, ranked_customers
WITH loads(loaded_on, seen_before) AS (VALUES
    (DATE '2025-01-31', DATE '2025-01-31'),
    (DATE '2025-07-01', DATE '2025-07-01'),
    (DATE '2025-07-31', DATE 'infinity')
), orders AS (
    SELECT * FROM ranked_orders JOIN loads ON received_date < seen_before
    QUALIFY place = min(place) OVER (PARTITION BY loaded_on, order_id)
), lines AS (
    SELECT * FROM ranked_order_details JOIN loads ON received_date < seen_before
    QUALIFY place = min(place) OVER (PARTITION BY loaded_on, order_id, product_id)
), customers AS (
    SELECT * FROM ranked_customers JOIN loads ON received_date < seen_before
    QUALIFY place = min(place) OVER (PARTITION BY loaded_on, customer_id)
), shippers AS (
    SELECT DISTINCT loaded_on, shipper_id AS ship_via
    FROM src_shippers JOIN loads ON received_date < seen_before
)
SELECT loaded_on, order_id, product_id, customer_id, order_date,
    coalesce(round(unit_price::DECIMAL(24, 2) * quantity * (1 - coalesce(discount, 0)), 2), 0)
        AS revenue
FROM orders
JOIN customers USING (loaded_on, customer_id)
JOIN shippers USING (loaded_on, ship_via)
LEFT JOIN lines USING (loaded_on, order_id)
WHERE country IS NOT NULL AND order_date BETWEEN DATE '1937-01-01' AND loaded_on
    AND required_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
