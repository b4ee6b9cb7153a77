-- The counts of every table after the run that catches up.
-- uses: runs.catch_up, table_counts
SELECT * EXCLUDE (run_date) FROM table_counts WHERE run_date = DATE '2025-07-31'
