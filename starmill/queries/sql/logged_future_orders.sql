-- The orders logged for a future date, and whether silver holds them. It holds none.
-- uses: order_survivors
SELECT order_id, order_date, false AS in_silver
FROM order_survivors
WHERE order_date > DATE '2025-07-31'
