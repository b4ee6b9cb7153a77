-- Each run's extract of src_order_details, and which of its rows survive.
-- uses: ranked_order_details
SELECT *, row_number() OVER (PARTITION BY run, order_id, product_id ORDER BY place) = 1 AS survives
FROM ranked_order_details
JOIN runs ON received_date < seen_before
LEFT JOIN (
    SELECT run, order_id, max(order_date) AS order_date
    FROM src_orders JOIN runs ON received_date < seen_before
    GROUP BY ALL
) USING (run, order_id)
WHERE since IS NULL OR order_date BETWEEN since AND run_date - 1
