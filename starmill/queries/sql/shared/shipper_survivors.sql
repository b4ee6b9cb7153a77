-- The row that stands for each shipper.
-- uses: ranked_shippers
SELECT * EXCLUDE (place) FROM ranked_shippers WHERE place = 1
