-- Every value of every source as text, with its row and column.
SELECT 'orders' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'order_details' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_order_details)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'customers' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'employees' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_employees)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'products' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'suppliers' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_suppliers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'shippers' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_shippers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'categories' AS entity, *
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM src_categories)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
