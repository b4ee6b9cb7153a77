-- Log entries per run, entity and reason.
-- uses: runs.daily, log_entries
SELECT run_date, entity, rejection_reason, count(*) AS rejected_rows
FROM log_entries JOIN runs USING (run)
GROUP BY ALL
