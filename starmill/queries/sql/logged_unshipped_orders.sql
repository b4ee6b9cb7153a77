-- The orders logged as not shipped, and whether silver holds them. It holds the dated ones.
-- uses: order_survivors
SELECT order_id, order_date, order_date IS NOT NULL AS in_silver
FROM order_survivors
WHERE shipped_date IS NULL AND (order_date > DATE '2025-07-31') IS NOT TRUE
