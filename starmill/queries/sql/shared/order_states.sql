-- The silver versions of each order. One is current from its run until before its next_run.
-- uses: extracted_orders
WITH sent AS (
    SELECT * REPLACE (
        coalesce(shipped_date, DATE '2099-12-31') AS shipped_date,
        coalesce(ship_region, 'NA') AS ship_region
    ), order_date AS valid_from
    FROM extracted_orders
    WHERE survives AND order_date <= run_date
), in_order AS (
    SELECT *, row(valid_from, customer_id, employee_id, order_date, required_date, shipped_date,
        ship_via, freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code,
        ship_country) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY order_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY run)
)
SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via,
    freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code, ship_country,
    valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY order_id ORDER BY run)
