-- The running share of revenue from the largest customer down.
-- uses: sales
SELECT *, row_number() OVER largest_first AS position,
    sum(revenue) OVER largest_first::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT customer_id, sum(revenue)::DECIMAL(28, 2) AS revenue FROM sales GROUP BY ALL)
WINDOW largest_first AS (ORDER BY revenue DESC, customer_id)
