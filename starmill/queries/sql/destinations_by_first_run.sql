-- Each destination country and the run that added it. Later runs leave it as it is.
-- uses: runs.daily, order_states
SELECT ship_country AS country_name, run_date AS added_on
FROM order_states JOIN runs ON run = from_run
WHERE ship_country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(ship_country) ORDER BY run, ship_country) = 1
