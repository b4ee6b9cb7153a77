-- Source orders by month and outcome.
SELECT date_trunc('month', order_date)::DATE AS order_month,
    CASE WHEN nth > 1 THEN 'Duplicated Order'
        WHEN order_date > DATE '2025-07-31' THEN 'Invalid future date'
        WHEN shipped_date IS NULL THEN 'Uncompleted Order'
        WHEN order_date IS NULL THEN 'Undated'
        ELSE 'Accepted' END AS outcome,
    count(*) AS row_count
FROM (
    SELECT order_date, shipped_date, unnest(generate_series(1, copies)) AS nth
    FROM (SELECT * EXCLUDE (received_date), count(*) AS copies FROM src_orders GROUP BY ALL)
)
GROUP BY ALL
