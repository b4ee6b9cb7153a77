-- The versions of the shipper dimension. One is current from its run until before its next_run.
-- uses: shipper_states
WITH members AS (
    SELECT runs.run, runs.run_date, valid_from AS first_valid, shipper_id, company_name, phone
    FROM shipper_states s
    JOIN runs ON run >= s.from_run AND run < s.next_run
), news AS (
    SELECT *, row(company_name, phone) AS content
    FROM members
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY shipper_id ORDER BY run)
)
SELECT * EXCLUDE (run, run_date, first_valid, content),
    CASE WHEN lag(run) OVER by_run IS NULL THEN first_valid ELSE run_date END AS valid_from,
    coalesce(lead(run_date) OVER by_run - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER by_run IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER by_run AS next_run
FROM news
WINDOW by_run AS (PARTITION BY shipper_id ORDER BY run)
