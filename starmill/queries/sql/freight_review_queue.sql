-- Every order numbered for a review of its freight: missing amounts first, then the highest.
-- uses: sold_orders
SELECT order_id, shipping_cost,
    row_number() OVER (ORDER BY shipping_cost DESC NULLS FIRST, order_id) AS position
FROM sold_orders
