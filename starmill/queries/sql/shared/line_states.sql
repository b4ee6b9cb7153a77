-- The silver versions of each line. One is current from its run until before its next_run.
-- uses: extracted_order_details
WITH sent AS (
    SELECT * REPLACE (
        CAST(coalesce(discount, 0) AS DECIMAL(5, 4)) AS discount
    ), order_date AS valid_from
    FROM extracted_order_details
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, unit_price, quantity, discount, order_date) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY order_id, product_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id,
        product_id ORDER BY run)
)
SELECT order_id, product_id, unit_price, quantity, discount, order_date, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY order_id, product_id ORDER BY run)
