-- Each product's mean revenue per line, rounded to cents with halves away from zero.
-- uses: sales
SELECT source_product_id,
    ((sign(sum(revenue)) * (((200 * abs(sum(revenue)))::HUGEINT + count(*))
        // (2 * count(*))))::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_per_line
FROM sales
WHERE source_product_id IS NOT NULL
GROUP BY source_product_id
