-- The rounded-up mean scores today.
-- uses: segments_by_load
SELECT max(avg_days) AS avg_days, max(avg_freq) AS avg_freq, max(avg_money) AS avg_money
FROM segments_by_load
WHERE loaded_on = DATE '2025-07-31'
