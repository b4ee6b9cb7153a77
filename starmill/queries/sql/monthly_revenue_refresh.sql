-- Per run and month, the revenue of the fact versions added, closed and current.
-- uses: runs.daily, fact_versions
SELECT run_date, date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(revenue) FILTER (from_run = run), 0)::DECIMAL(28, 2) AS revenue_added,
    coalesce(sum(revenue) FILTER (next_run = run), 0)::DECIMAL(28, 2) AS revenue_removed,
    coalesce(sum(revenue) FILTER (next_run > run), 0)::DECIMAL(28, 2) AS revenue
FROM fact_versions JOIN runs ON from_run <= run
GROUP BY ALL
