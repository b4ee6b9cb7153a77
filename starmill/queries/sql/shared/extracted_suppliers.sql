-- Each run's extract of src_suppliers, and which of its rows survive.
-- uses: ranked_suppliers
SELECT *, row_number() OVER (PARTITION BY run, supplier_id ORDER BY place) = 1 AS survives
FROM ranked_suppliers JOIN runs ON received_date < seen_before
WHERE since IS NULL OR last_update BETWEEN since AND run_date - 1
