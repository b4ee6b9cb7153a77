-- The months numbered from the one with the most orders.
-- uses: sold_orders
SELECT *, row_number() OVER (ORDER BY order_count DESC, order_month DESC)::INT AS position
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count
    FROM sold_orders GROUP BY ALL
)
