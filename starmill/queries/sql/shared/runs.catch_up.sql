-- An initial run, and one a month later that reaches two months back.
SELECT * FROM (VALUES
    (1, DATE '2025-07-01', NULL, DATE '2025-07-01'),
    (2, DATE '2025-07-31', DATE '2025-06-01', DATE '2025-07-31')
) AS runs(run, run_date, since, seen_before)
