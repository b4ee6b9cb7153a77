-- How many different customers bought each product, and for how much.
-- uses: sales
SELECT source_product_id, count(DISTINCT customer_id) AS customers,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
WHERE source_product_id IS NOT NULL
GROUP BY ALL
