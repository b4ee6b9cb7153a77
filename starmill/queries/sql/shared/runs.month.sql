-- An initial run on the first of July, and a daily one on each other day of that month.
SELECT run, run_date, CASE WHEN run > 1 THEN run_date - 1 END AS since, run_date AS seen_before
FROM (SELECT day::INT AS run, make_date(2025, 7, day) AS run_date FROM range(1, 32) AS days(day))
