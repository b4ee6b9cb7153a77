-- The source lines per day received.
SELECT received_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    count(*) - count(discount) AS null_discounts, sum(quantity)::BIGINT AS quantity
FROM src_order_details
GROUP BY received_date
