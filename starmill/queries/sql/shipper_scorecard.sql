-- Orders by shipper and quarter.
-- uses: sold_orders
SELECT shipper_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
    count(*) AS order_count,
    count(*) FILTER (delivery_status = 'On Time') AS on_time_orders,
    count(*) FILTER (delivery_status = 'Delayed') AS delayed_orders,
    count(*) FILTER (delivery_status = 'Not Delivered') AS undelivered_orders,
    (sum(shipped_date - required_date) FILTER (delivery_status = 'Delayed'))::DOUBLE
        / delayed_orders AS average_delay,
    coalesce(sum(shipping_cost), 0)::DECIMAL(28, 2) AS freight,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sold_orders
GROUP BY 1, 2, 3
