-- The units of each product that were sold, and those that were returned.
-- uses: sales
SELECT source_product_id, sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
    sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_returned
FROM sales
WHERE source_product_id IS NOT NULL
GROUP BY ALL
