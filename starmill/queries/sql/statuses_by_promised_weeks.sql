-- Orders by the whole weeks that were allowed for shipping, and by how that turned out.
-- uses: sold_orders
SELECT floor((required_date - order_date) / 7)::BIGINT AS promised_weeks, delivery_status,
    count(*) AS order_count
FROM sold_orders
GROUP BY ALL
