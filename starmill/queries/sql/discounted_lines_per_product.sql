-- The percentage of each product's lines that were discounted, as text for a report.
-- uses: sales
SELECT source_product_id,
    ((20000 * count(*) FILTER (discount > 0) + count(*)) // (2 * count(*))) * 0.01 || '%'
        AS discounted_lines
FROM sales
WHERE source_product_id IS NOT NULL
GROUP BY source_product_id
