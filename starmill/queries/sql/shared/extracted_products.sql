-- Each run's extract of src_products, and which of its rows survive.
-- uses: ranked_products
SELECT *, row_number() OVER (PARTITION BY run, product_id ORDER BY place) = 1 AS survives
FROM ranked_products JOIN runs ON received_date < seen_before
WHERE since IS NULL OR last_update BETWEEN since AND run_date - 1
