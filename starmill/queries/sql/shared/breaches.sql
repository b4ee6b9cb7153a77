-- The required columns and widths that each run breaks.
-- uses: written_rows, required_columns, widths
WITH required AS (
    SELECT entity AS table_name, column_name, in_bronze AS is_required FROM required_columns
    UNION ALL VALUES ('customers_dim', 'customer_name', true), ('suppliers_dim', 'supplier_name', true)
), limits AS (
    SELECT * FROM widths
    UNION ALL VALUES (10, 'customerid'), (50, 'emp_name')
    UNION ALL SELECT 40, unnest(['customer_name', 'customer_title', 'customer_company',
        'supplier_name', 'supplier_title', 'supplier_company', 'country_name'])
), written AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM written_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (layer, table_name, from_run))))
)
SELECT run_date, layer, table_name, column_name,
    if(cell IS NULL, 'not null', 'at most ' || max_length || ' characters') AS rule,
    count(*) AS breaching_rows, max(length(cell))::INT AS longest
FROM written
JOIN runs ON run = from_run::INT
LEFT JOIN required USING (table_name, column_name)
LEFT JOIN limits USING (column_name)
WHERE length(cell) > max_length OR (is_required AND cell IS NULL)
GROUP BY ALL
