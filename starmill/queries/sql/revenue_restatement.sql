-- The fact at the start of this month against the fact today.
-- uses: sales_by_load
WITH months AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
        concat(order_id, '/', product_id) AS line
    FROM sales_by_load
    WHERE order_date < DATE '2025-07-01'
)
SELECT order_month,
    coalesce(sum(was.revenue), 0)::DECIMAL(28, 2) AS reported_revenue,
    coalesce(sum(now.revenue), 0)::DECIMAL(28, 2) AS restated_revenue,
    count(*) - count(was.revenue) AS added_rows,
    count(*) - count(now.revenue) AS removed_rows,
    count(*) FILTER (was.revenue <> now.revenue) AS changed_rows
FROM (FROM months WHERE loaded_on = DATE '2025-07-01') was
FULL JOIN (FROM months WHERE loaded_on = DATE '2025-07-31') now USING (order_month, line)
GROUP BY order_month
