-- Each attribute of a version that differs from the version before.
-- uses: customer_history
SELECT customer_id, valid_from AS changed_on, column_name,
    lag(new_value) OVER by_date AS old_value, new_value
FROM customer_history
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
    company_name, contact_name, contact_title, address, city, region, postal_code, country, phone,
        fax
))
WINDOW by_date AS (PARTITION BY customer_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER by_date > 1 AND old_value IS DISTINCT FROM new_value
