-- Every month of each country against the months one and twelve before.
-- uses: sales
WITH spine AS (
    SELECT country_name,
        unnest(generate_series(
            date_trunc('month', min(order_date)), DATE '2025-07-01', INTERVAL 1 MONTH
        ))::DATE AS order_month
    FROM sales WHERE country_name IS NOT NULL GROUP BY country_name
), filled AS (
    SELECT country_name, order_month, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM spine
    LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM sales)
        USING (country_name, order_month)
    GROUP BY ALL
)
SELECT now.*,
    (now.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS monthly_growth,
    (now.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS yearly_growth
FROM filled now
LEFT JOIN filled m
    ON m.country_name = now.country_name AND m.order_month = now.order_month - INTERVAL 1 MONTH
LEFT JOIN filled y
    ON y.country_name = now.country_name AND y.order_month = now.order_month - INTERVAL 1 YEAR
