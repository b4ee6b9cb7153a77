-- An initial run and two daily ones. A run without a since date takes all that it sees.
SELECT * FROM (VALUES
    (1, DATE '2025-07-29', NULL, DATE '2025-07-29'),
    (2, DATE '2025-07-30', DATE '2025-07-29', DATE '2025-07-30'),
    (3, DATE '2025-07-31', DATE '2025-07-30', DATE '2025-07-31')
) AS runs(run, run_date, since, seen_before)
