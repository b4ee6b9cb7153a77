-- Each customer's segment today.
-- uses: segments_by_load
SELECT customer_id, segment_name, avg_days, avg_freq, avg_money
FROM segments_by_load
WHERE loaded_on = DATE '2025-07-31'
