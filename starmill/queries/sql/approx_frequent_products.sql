-- The products with at least 0.2% of the source lines.
SELECT product_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM src_order_details
GROUP BY product_id
QUALIFY 500 * estimated_rows >= total_rows
