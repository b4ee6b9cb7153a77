-- The product tables before and after the rejection logs are emptied.
SELECT unnest(['bronze', 'rejects', 'silver']) AS layer,
    unnest([all_rows, all_rows - all_keys, all_keys]) AS rows_before,
    unnest([all_rows, 0, all_keys]) AS rows_after
FROM (SELECT count(*) AS all_rows, count(DISTINCT product_id) AS all_keys FROM src_products)
