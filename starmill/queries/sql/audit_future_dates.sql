-- Source orders dated after today.
SELECT order_id, order_date FROM src_orders WHERE order_date > DATE '2025-07-31'
