-- The ten orders with the most revenue; of equal ones, the earlier ids.
-- uses: sold_orders
SELECT order_id, customer_id, revenue::DECIMAL(28, 2) AS revenue
FROM sold_orders
ORDER BY revenue DESC, order_id
LIMIT 10
