-- Per month received, the lines that get their order's date and those that stay without one.
-- uses: dated_lines
SELECT date_trunc('month', received_date)::DATE AS received_month,
    count(order_date) AS dated_lines, count(*) - count(order_date) AS undated_lines
FROM dated_lines
GROUP BY ALL
