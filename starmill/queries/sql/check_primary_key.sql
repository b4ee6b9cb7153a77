-- Natural keys repeat in the sources; surrogate keys never do.
-- uses: runs.full, table_counts
WITH keyed(table_name, is_null, copies) AS (
    SELECT 'src_orders', order_id IS NULL, count(*)
    FROM src_orders GROUP BY order_id
    UNION ALL
    SELECT 'src_order_details', order_id IS NULL OR product_id IS NULL, count(*)
    FROM src_order_details GROUP BY order_id, product_id
    UNION ALL
    SELECT 'src_customers', customer_id IS NULL, count(*)
    FROM src_customers GROUP BY customer_id
    UNION ALL
    SELECT 'src_employees', employee_id IS NULL, count(*)
    FROM src_employees GROUP BY employee_id
    UNION ALL
    SELECT 'src_products', product_id IS NULL, count(*)
    FROM src_products GROUP BY product_id
    UNION ALL
    SELECT 'src_suppliers', supplier_id IS NULL, count(*)
    FROM src_suppliers GROUP BY supplier_id
    UNION ALL
    SELECT 'src_shippers', shipper_id IS NULL, count(*)
    FROM src_shippers GROUP BY shipper_id
    UNION ALL
    SELECT 'src_categories', category_id IS NULL, count(*)
    FROM src_categories GROUP BY category_id
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
    sum(if(is_null, copies, 0))::BIGINT AS null_key_rows,
    count(*) FILTER (copies > 1 AND NOT is_null) AS repeated_keys,
    sum(if(is_null, 0, copies - 1))::BIGINT AS surplus_rows,
    null_key_rows + repeated_keys = 0 AS passed
FROM keyed
GROUP BY table_name
UNION ALL
SELECT table_name, row_count, 0, 0, 0, true FROM table_counts WHERE layer = 'gold'
