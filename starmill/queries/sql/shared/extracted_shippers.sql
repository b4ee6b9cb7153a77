-- Each run's extract of src_shippers, and which of its rows survive.
-- uses: ranked_shippers
SELECT *, row_number() OVER (PARTITION BY run, shipper_id ORDER BY place) = 1 AS survives
FROM ranked_shippers JOIN runs ON received_date < seen_before
WHERE since IS NULL OR last_update BETWEEN since AND run_date - 1
