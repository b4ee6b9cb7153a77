-- The shipping date and region of each accepted order, with missing ones filled in.
-- uses: order_survivors
SELECT order_id, order_date, coalesce(shipped_date, DATE '2099-12-31') AS shipped_date,
    coalesce(ship_region, 'NA') AS ship_region
FROM order_survivors
WHERE order_date <= DATE '2025-07-31'
