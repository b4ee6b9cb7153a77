-- Each order in types that any system can read: text, a timestamp and whole cents.
-- uses: order_survivors
SELECT order_id::VARCHAR AS order_id, order_date::TIMESTAMP AS ordered_at,
    (freight * 100)::BIGINT AS freight_cents
FROM order_survivors
