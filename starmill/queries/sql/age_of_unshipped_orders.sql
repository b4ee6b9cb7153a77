-- How many days each unshipped order has been waiting.
-- uses: sold_orders
SELECT order_id, (DATE '2025-07-31' - order_date)::INT AS days_waiting
FROM sold_orders
WHERE delivery_status = 'Not Delivered'
