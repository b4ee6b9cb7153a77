-- The source orders without copies, whenever those were received.
SELECT DISTINCT * EXCLUDE (received_date) FROM src_orders
