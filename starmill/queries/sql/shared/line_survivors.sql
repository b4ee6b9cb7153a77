-- The row that stands for each line.
-- uses: ranked_order_details
SELECT * EXCLUDE (place) FROM ranked_order_details WHERE place = 1
