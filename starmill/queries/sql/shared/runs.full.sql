-- One load of every source row.
SELECT * FROM (VALUES
    (1, DATE '2025-07-31', CAST(NULL AS DATE), DATE 'infinity')
) AS runs(run, run_date, since, seen_before)
