-- The row that stands for each order.
-- uses: ranked_orders
SELECT * EXCLUDE (place) FROM ranked_orders WHERE place = 1
