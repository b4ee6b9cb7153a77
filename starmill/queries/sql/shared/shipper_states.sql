-- The silver versions of each shipper. One is current from its run until before its next_run.
-- uses: extracted_shippers
WITH sent AS (
    SELECT *, coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM extracted_shippers
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, company_name, phone) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY shipper_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY shipper_id ORDER BY run)
)
SELECT shipper_id, company_name, phone, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY shipper_id ORDER BY run)
