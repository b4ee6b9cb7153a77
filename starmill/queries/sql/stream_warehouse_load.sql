-- The rows of every table after one full load, by the month of their order.
-- uses: runs.full, table_counts
WITH dated(layer, table_name, order_date, revenue) AS (
    SELECT 'gold', 'orders_fact', order_date, revenue FROM fact_versions
    UNION ALL SELECT 'bronze', 'orders', order_date, NULL FROM extracted_orders
    UNION ALL SELECT 'bronze', 'order_details', order_date, NULL FROM extracted_order_details
    UNION ALL SELECT 'silver', 'orders', order_date, NULL FROM order_states
    UNION ALL SELECT 'silver', 'order_details', order_date, NULL FROM line_states
    UNION ALL SELECT 'rejects', 'orders', order_date, NULL
        FROM extracted_orders WHERE NOT survives OR order_date > run_date OR shipped_date IS NULL
    UNION ALL SELECT 'rejects', 'order_details', order_date, NULL
        FROM extracted_order_details WHERE NOT survives
)
SELECT layer, table_name, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS row_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dated GROUP BY ALL
UNION ALL
SELECT layer, table_name, NULL, row_count, NULL
FROM table_counts WHERE table_name NOT LIKE 'order%' AND row_count > 0
