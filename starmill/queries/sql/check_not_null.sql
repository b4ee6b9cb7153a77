-- Nulls in the required columns.
-- uses: cells, required_columns
SELECT entity, column_name, count(*) AS checked_rows, count(*) - count(cell) AS null_rows
FROM cells JOIN required_columns USING (entity, column_name)
GROUP BY ALL
