-- Each customer's three scores today.
-- uses: segments_by_load
SELECT customer_id, recency, frequency, monetary
FROM segments_by_load
WHERE loaded_on = DATE '2025-07-31'
