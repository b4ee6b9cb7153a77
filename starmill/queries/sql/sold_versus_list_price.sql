-- Each line against the greatest product row that was in effect on its day.
-- uses: sales
SELECT source_product_id, count(*) AS line_count,
    count(*) FILTER (unit_price < list_price) AS below_list_lines,
    sum(list_price::DECIMAL(24, 2) * quantity)::DECIMAL(28, 2) AS list_value,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT s.*, p.unit_price AS list_price
    FROM sales s JOIN ranked_products p ON p.product_id = source_product_id
    WHERE coalesce(last_update <= order_date, true)
    QUALIFY place = min(place) OVER (PARTITION BY order_id, source_product_id)
)
WHERE list_price IS NOT NULL
GROUP BY ALL
