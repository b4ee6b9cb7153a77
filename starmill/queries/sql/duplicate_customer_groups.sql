-- Each customer under the smallest id that reaches it through shared traits.
-- uses: customer_survivors
WITH RECURSIVE traits AS (
    SELECT customer_id, [regexp_replace(phone, '[^0-9]', '', 'g')] AS trait
    FROM customer_survivors WHERE regexp_matches(phone, '[1-9]')
    UNION ALL
    SELECT customer_id, [upper(trim(company_name, ' ')), upper(trim(address, ' '))]
    FROM customer_survivors WHERE trim(company_name, ' ') <> '' AND trim(address, ' ') <> ''
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits
), links(here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customer_survivors
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
