-- The order lines whose quantity has been corrected since the start of the month.
-- uses: line_survivors
SELECT order_id, product_id, former_quantity, quantity
FROM (
    SELECT order_id, product_id, arg_min(quantity, place) AS former_quantity
    FROM ranked_order_details WHERE received_date < DATE '2025-07-01' GROUP BY ALL
)
JOIN line_survivors USING (order_id, product_id)
WHERE former_quantity <> quantity
