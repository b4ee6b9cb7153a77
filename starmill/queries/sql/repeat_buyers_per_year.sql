-- The customers who ordered in each year, and those of them who did so more than once.
-- uses: sold_orders
SELECT year, count(*) AS buyers, count(*) FILTER (orders > 1) AS repeat_buyers
FROM (
    SELECT year(order_date)::INT AS year, customer_id, count(*) AS orders
    FROM sold_orders GROUP BY ALL
)
GROUP BY year
