-- The silver versions of each customer. One is current from its run until before its next_run.
-- uses: extracted_customers
WITH sent AS (
    SELECT * REPLACE (
        CASE WHEN region <> 'IncorrectRegion' THEN region ELSE 'NA' END AS region,
        coalesce(postal_code, 'NA') AS postal_code,
        coalesce(regexp_replace(phone, '[. ]', '-', 'g'), 'NA') AS phone,
        coalesce(regexp_replace(fax, '[. ]', '-', 'g'), 'NA') AS fax
    ), coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM extracted_customers
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, company_name, contact_name, contact_title, address, city, region,
        postal_code, country, phone, fax) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY customer_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY run)
)
SELECT customer_id, company_name, contact_name, contact_title, address, city, region, postal_code,
    country, phone, fax, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY customer_id ORDER BY run)
