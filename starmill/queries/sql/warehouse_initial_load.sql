-- The counts of every table after one full load.
-- uses: runs.full, table_counts
SELECT * EXCLUDE (run_date) FROM table_counts
