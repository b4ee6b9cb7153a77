-- Revenue per order, rounded in whole cents.
-- uses: sales
SELECT revenue, order_count,
    ((sign(revenue) * (((200 * abs(revenue))::HUGEINT + order_count)
        // nullif(2 * order_count, 0)))::BIGINT * 0.01)::DECIMAL(18, 2) AS average_order_value
FROM (
    SELECT sum(revenue)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT order_id) AS order_count FROM sales
)
