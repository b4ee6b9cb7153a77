-- Every product's greatest row in effect at every month end, summed by category.
-- uses: ranked_products
SELECT month_end, coalesce(category_id, 0) AS category_id, count(*) AS products,
    coalesce(sum(units_in_stock), 0)::BIGINT AS units,
    coalesce(sum(unit_price::DECIMAL(24, 2) * units_in_stock), 0)::DECIMAL(28, 2) AS stock_value
FROM (
    SELECT *
    FROM ranked_products
    JOIN (
        SELECT last_day(month::DATE) AS month_end
        FROM generate_series(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS m(month)
    ) ON coalesce(last_update, DATE '-infinity') <= month_end
    QUALIFY place = min(place) OVER (PARTITION BY month_end, product_id)
)
GROUP BY ALL
