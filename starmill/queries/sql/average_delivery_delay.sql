-- Days late per delayed order, counted once per line and once per order.
-- uses: sales
SELECT count(*) AS delayed_orders,
    (((200 * sum(days * lines) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS average_delivery_delay,
    (((200 * sum(days) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS per_order_delay
FROM (
    SELECT order_id, shipped_date - required_date AS days, count(*) AS lines
    FROM sales WHERE delivery_status = 'Delayed' GROUP BY ALL
)
