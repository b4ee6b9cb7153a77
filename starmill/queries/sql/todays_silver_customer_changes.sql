-- The customer versions that today's run adds to silver, and those that it closes.
-- uses: runs.daily, customer_states
SELECT customer_id, valid_from, valid_to, next_run = 3 AS closed
FROM customer_states
WHERE 3 IN (from_run, next_run)
