-- Every cleansed customer version, from all source rows.
-- uses: ranked_customers
WITH daily AS (
    SELECT * REPLACE (
        CASE WHEN region <> 'IncorrectRegion' THEN region ELSE 'NA' END AS region,
        coalesce(postal_code, 'NA') AS postal_code,
        coalesce(regexp_replace(phone, '[. ]', '-', 'g'), 'NA') AS phone,
        coalesce(regexp_replace(fax, '[. ]', '-', 'g'), 'NA') AS fax
    ), coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM ranked_customers
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, valid_from)
), news AS (
    SELECT *, [company_name, contact_name, contact_title, address, city, region, postal_code,
        country, phone, fax] AS content
    FROM daily
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT * EXCLUDE (last_update, received_date, place, content),
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(valid_from) OVER later IS NULL AS valid_flag
FROM news
WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from)
