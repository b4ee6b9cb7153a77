-- The customer versions that today's run adds to gold and closes there. Idle edits make none.
-- uses: runs.daily, customer_versions
SELECT customer_id, valid_from, valid_to, next_run = 3 AS closed
FROM customer_versions
WHERE 3 IN (from_run, next_run)
