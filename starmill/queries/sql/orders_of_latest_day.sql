-- The orders of the last day on which any was placed.
-- uses: sold_orders
SELECT order_id, customer_id, order_date
FROM sold_orders
QUALIFY order_date = max(order_date) OVER ()
