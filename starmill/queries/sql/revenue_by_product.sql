-- Revenue per name of a known product.
-- uses: sales
SELECT product_name, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales JOIN known_products p ON p.product_id = source_product_id
GROUP BY ALL
