-- The silver versions of each supplier. One is current from its run until before its next_run.
-- uses: extracted_suppliers
WITH sent AS (
    SELECT * REPLACE (
        coalesce(region, 'NA') AS region,
        coalesce(regexp_replace(phone, '[. ]', '-', 'g'), 'NA') AS phone,
        coalesce(regexp_replace(fax, '[. ]', '-', 'g'), 'NA') AS fax,
        coalesce(homepage, 'NA') AS homepage
    ), coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM extracted_suppliers
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, company_name, contact_name, contact_title, address, city, region,
        postal_code, country, phone, fax, homepage) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY supplier_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY supplier_id ORDER BY run)
)
SELECT supplier_id, company_name, contact_name, contact_title, address, city, region, postal_code,
    country, phone, fax, homepage, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY supplier_id ORDER BY run)
