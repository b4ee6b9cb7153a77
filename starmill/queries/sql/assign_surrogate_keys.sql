-- Lines numbered by the batch that first held them, then by order and product.
SELECT *, row_number() OVER (ORDER BY batch, order_id, product_id) AS line_key
FROM (
    SELECT order_id, product_id, if(min(received_date) < DATE '2025-07-01', 1, 2) AS batch
    FROM src_order_details GROUP BY order_id, product_id
)
