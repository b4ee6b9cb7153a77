-- The cleansed survivor of every order that is dated and not in the future.
-- uses: order_survivors
SELECT * EXCLUDE (received_date) REPLACE (
    coalesce(shipped_date, DATE '2099-12-31') AS shipped_date,
    coalesce(ship_region, 'NA') AS ship_region
)
FROM order_survivors
WHERE order_date <= DATE '2025-07-31'
