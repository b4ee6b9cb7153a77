-- Per key with several rows, the rejected ones and those of them that differ from the survivor.
-- uses: ranked_orders, ranked_order_details, ranked_customers, ranked_employees, ranked_products
-- uses: ranked_suppliers, ranked_shippers, ranked_categories
WITH contents(entity, key_text, noun, place, content) AS (
    SELECT 'orders', concat_ws('/', order_id), 'Order', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_orders)
    UNION ALL
    SELECT 'order_details', concat_ws('/', order_id, product_id), 'Order', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_order_details)
    UNION ALL
    SELECT 'customers', concat_ws('/', customer_id), 'Customer', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_customers)
    UNION ALL
    SELECT 'employees', concat_ws('/', employee_id), 'Employee', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_employees)
    UNION ALL
    SELECT 'products', concat_ws('/', product_id), 'Product', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_products)
    UNION ALL
    SELECT 'suppliers', concat_ws('/', supplier_id), 'Supplier', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_suppliers)
    UNION ALL
    SELECT 'shippers', concat_ws('/', shipper_id), 'Shipper', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_shippers)
    UNION ALL
    SELECT 'categories', concat_ws('/', category_id), 'Category', place,
        [*COLUMNS(* EXCLUDE (received_date, place))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ranked_categories)
)
SELECT entity, key_text, count(*) AS rejected_rows,
    count(*) FILTER (rejected.content IS DISTINCT FROM kept.content) AS conflicting_rows,
    'Duplicated ' || kept.noun AS rejection_reason
FROM contents rejected JOIN contents kept USING (entity, key_text)
WHERE rejected.place <> '1' AND kept.place = '1'
GROUP BY ALL
