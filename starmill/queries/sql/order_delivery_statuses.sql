-- Whether each order was shipped on time, late or not at all.
-- uses: sold_orders
SELECT order_id, order_date, required_date, shipped_date, delivery_status FROM sold_orders
