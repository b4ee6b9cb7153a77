-- The row that stands for each supplier.
-- uses: ranked_suppliers
SELECT * EXCLUDE (place) FROM ranked_suppliers WHERE place = 1
