-- Each customer's phone and fax number as silver writes them.
-- uses: customer_survivors
SELECT customer_id, coalesce(replace(replace(phone, '.', '-'), ' ', '-'), 'NA') AS phone,
    coalesce(replace(replace(fax, '.', '-'), ' ', '-'), 'NA') AS fax
FROM customer_survivors
