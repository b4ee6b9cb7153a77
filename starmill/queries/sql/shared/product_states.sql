-- The silver versions of each product. One is current from its run until before its next_run.
-- uses: extracted_products
WITH sent AS (
    SELECT *, coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM extracted_products
    WHERE survives
), in_order AS (
    SELECT *, row(valid_from, product_name, supplier_id, category_id, quantity_per_unit,
        unit_price, units_in_stock, units_on_order, reorder_level, discontinued) AS content
    FROM sent
    QUALIFY valid_from IS NOT DISTINCT FROM
        max(valid_from) OVER (PARTITION BY product_id ORDER BY run)
), news AS (
    SELECT * FROM in_order
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY run)
)
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
    units_in_stock, units_on_order, reorder_level, discontinued, valid_from,
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER later IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER later AS next_run
FROM news
WINDOW later AS (PARTITION BY product_id ORDER BY run)
