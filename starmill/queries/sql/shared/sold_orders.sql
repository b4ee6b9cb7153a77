-- The fact reduced to one row per order.
-- uses: sales
SELECT order_id, customer_id, shipper_id, country_name, order_date, required_date, shipped_date,
    shipping_cost, delivery_status, sum(revenue) AS revenue
FROM sales
GROUP BY ALL
