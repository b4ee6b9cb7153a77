-- Revenue per segment today.
-- uses: segments_by_load
SELECT segment_name, sum(monetary)::DECIMAL(28, 2) AS revenue
FROM segments_by_load
WHERE loaded_on = DATE '2025-07-31'
GROUP BY ALL
