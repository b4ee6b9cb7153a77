-- A source is stored whole if none of its rows breaks a rule.
-- uses: cells, required_columns, widths
SELECT entity, count(DISTINCT row_id) AS source_rows,
    count(DISTINCT row_id) FILTER (length(cell) > max_length OR (in_bronze AND cell IS NULL))
        AS bad_rows,
    bad_rows = 0 AS published,
    CASE WHEN bad_rows = 0 THEN source_rows ELSE 0 END AS stored_rows
FROM cells
LEFT JOIN required_columns USING (entity, column_name)
LEFT JOIN widths USING (column_name)
GROUP BY entity
