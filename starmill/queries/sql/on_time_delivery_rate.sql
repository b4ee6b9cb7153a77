-- On-time orders as a whole percentage of delivered ones.
-- uses: sales
SELECT count(DISTINCT order_id) FILTER (delivery_status = 'On Time') AS on_time_orders,
    count(DISTINCT order_id) FILTER (delivery_status <> 'Not Delivered') AS delivered_orders,
    ((200 * on_time_orders + delivered_orders) // nullif(2 * delivered_orders, 0))::DECIMAL(5, 2)
        AS on_time_delivery_rate
FROM sales
