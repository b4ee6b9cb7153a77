-- The customer tables after an initial load, and after another that creates them anew.
SELECT unnest(['bronze', 'rejects', 'silver']) AS layer,
    unnest([early_rows, early_rows - early_keys, early_keys]) AS rows_before,
    unnest([all_rows, all_rows - all_keys, all_keys]) AS rows_after
FROM (
    SELECT count(*) FILTER (received_date < DATE '2025-07-01') AS early_rows,
        count(DISTINCT customer_id) FILTER (received_date < DATE '2025-07-01') AS early_keys,
        count(*) AS all_rows, count(DISTINCT customer_id) AS all_keys
    FROM src_customers
)
