-- The required columns and widths that each of three runs finds broken.
-- uses: runs.daily, breaches
SELECT run_date, layer, table_name, column_name,
    if(rule = 'not null', 'not_null', 'max_length') AS rule, breaching_rows AS bad_rows, longest
FROM breaches
