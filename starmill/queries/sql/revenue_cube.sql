-- The fact cubed by year, country and category.
-- uses: sales
SELECT grouping(year, country_name, category_name)::INT AS grouping_level,
    year, country_name, category_name, sum(revenue)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT s.*, year(order_date)::INT AS year,
        coalesce(category_name, 'No Category') AS category_name
    FROM sales s LEFT JOIN known_products p ON p.product_id = source_product_id
)
GROUP BY CUBE (year, country_name, category_name)
HAVING count(*) > 0
