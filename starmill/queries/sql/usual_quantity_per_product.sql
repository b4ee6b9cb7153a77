-- The whole number of units that covers each product's average line.
-- uses: sales
SELECT source_product_id, ceil(avg(quantity))::BIGINT AS usual_quantity
FROM sales
WHERE source_product_id IS NOT NULL
GROUP BY ALL
