-- What discounts cost on each product, and their share of its undiscounted value.
-- uses: sales
SELECT source_product_id, (sum(gross) - sum(revenue))::DECIMAL(28, 2) AS discount_given,
    discount_given::DOUBLE / nullif(sum(gross), 0)::DOUBLE AS discount_share
FROM (SELECT *, unit_price::DECIMAL(24, 2) * quantity AS gross FROM sales)
WHERE source_product_id IS NOT NULL
GROUP BY source_product_id
