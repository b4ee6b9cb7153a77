-- Text that is wider than declared.
-- uses: cells, widths
SELECT entity, column_name, max_length,
    count(*) FILTER (length(cell) > max_length) AS too_long_rows,
    max(length(cell))::INT AS longest
FROM cells JOIN widths USING (column_name)
GROUP BY ALL
