-- Each run's extract of src_orders, and which of its rows survive.
-- uses: ranked_orders
SELECT *, row_number() OVER (PARTITION BY run, order_id ORDER BY place) = 1 AS survives
FROM ranked_orders JOIN runs ON received_date < seen_before
WHERE since IS NULL OR order_date BETWEEN since AND run_date - 1
