-- The five leading products of each category and year.
-- uses: sales
SELECT year, category_name,
    row_number() OVER (peers ORDER BY revenue DESC, product_id)::INT AS position,
    product_id, product_name, revenue, sum(revenue) OVER peers::DECIMAL(28, 2) AS category_revenue
FROM (
    SELECT year(order_date)::INT AS year, category_name, p.product_id, product_name,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM sales JOIN known_products p ON p.product_id = source_product_id
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY year, category_name)
QUALIFY position <= 5
