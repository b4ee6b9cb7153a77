-- Each customer's latest of two segments, but for the surrogate keys, whose order is free.
-- uses: segments_by_load
SELECT customer_id AS customerid, arg_max(segment_name, loaded_on) AS segmentname,
    min(loaded_on) AS first_run, max(loaded_on) AS last_run
FROM segments_by_load
WHERE loaded_on IN (DATE '2025-01-31', DATE '2025-07-31')
GROUP BY customer_id
