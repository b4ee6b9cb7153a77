-- Customers by their segment half a year ago and today.
-- uses: segments_by_load
SELECT was.segment_name AS from_segment, now.segment_name AS to_segment, count(*) AS customers,
    sum(coalesce(now.monetary, 0) - coalesce(was.monetary, 0))::DECIMAL(28, 2) AS monetary_change
FROM (FROM segments_by_load WHERE loaded_on = DATE '2025-01-31') was
FULL JOIN (FROM segments_by_load WHERE loaded_on = DATE '2025-07-31') now USING (customer_id)
GROUP BY ALL
