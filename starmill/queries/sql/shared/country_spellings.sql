-- Each country under the smallest spelling of the first run that saw it.
-- uses: order_states, customer_states, employee_states, supplier_states
SELECT upper(country) AS country_identity, country AS country_name, from_run AS country_run
FROM (
    SELECT from_run, country FROM customer_states
    UNION SELECT from_run, country FROM employee_states
    UNION SELECT from_run, country FROM supplier_states
    UNION SELECT from_run, ship_country FROM order_states
)
WHERE country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(country) ORDER BY from_run, country) = 1
