-- Revenue per month, with its labels.
-- uses: months
SELECT year(month)::INT AS year, strftime(month, '%m') AS month_number,
    rpad(monthname(month), 9, ' ') AS month_name, revenue, row_num
FROM months
