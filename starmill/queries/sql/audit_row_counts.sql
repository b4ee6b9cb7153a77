-- Rows of each entity at each step of one full load.
-- uses: sales
SELECT entity, bronze_rows, duplicate_rows, screened_rows,
    bronze_rows - duplicate_rows - screened_rows AS silver_rows,
    gold_keys, silver_rows - gold_keys AS lost_keys
FROM (
    SELECT 'orders', count(*), count(*) FILTER (place > 1),
        count(*) FILTER (place = 1 AND (order_date IS NULL OR order_date > DATE '2025-07-31')),
        (SELECT count(DISTINCT order_id) FROM sales) FROM ranked_orders
    UNION ALL
    SELECT 'order_details', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(source_product_id) FROM sales) FROM ranked_order_details
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(country) FROM customer_survivors) FROM ranked_customers
    UNION ALL
    SELECT 'employees', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(*) FROM known_employees) FROM ranked_employees
    UNION ALL
    SELECT 'products', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(*) FROM known_products) FROM ranked_products
    UNION ALL
    SELECT 'suppliers', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(country) FROM supplier_survivors) FROM ranked_suppliers
    UNION ALL
    SELECT 'shippers', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(*) FROM shipper_survivors) FROM ranked_shippers
    UNION ALL
    SELECT 'categories', count(*), count(*) FILTER (place > 1), 0,
        (SELECT count(DISTINCT matched_category) FROM known_products) FROM ranked_categories
) AS counts(entity, bronze_rows, duplicate_rows, screened_rows, gold_keys)
