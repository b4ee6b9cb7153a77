-- The versions of the product dimension. One is current from its run until before its next_run.
-- uses: product_states, supplier_versions, extracted_categories
WITH members AS (
    SELECT runs.run, runs.run_date, valid_from AS first_valid, product_id, product_name,
        supplier_id, quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level,
        discontinued, coalesce(c.category_id, 0) AS category_id,
        coalesce(c.category_name, 'No Category') AS category_name
    FROM product_states s
    JOIN runs ON run >= s.from_run AND run < s.next_run
    LEFT JOIN extracted_categories c
        ON c.run = runs.run AND c.survives AND c.category_id = s.category_id
    WHERE supplier_id IN (SELECT supplier_id FROM supplier_versions v WHERE v.from_run <= runs.run)
), news AS (
    SELECT *, row(product_name, supplier_id, quantity_per_unit, unit_price, units_in_stock,
        units_on_order, reorder_level, discontinued, category_id, category_name) AS content
    FROM members
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY run)
)
SELECT * EXCLUDE (run, run_date, first_valid, content),
    CASE WHEN lag(run) OVER by_run IS NULL THEN first_valid ELSE run_date END AS valid_from,
    coalesce(lead(run_date) OVER by_run - 1, DATE '2099-12-31') AS valid_to,
    lead(run) OVER by_run IS NULL AS valid_flag,
    run AS from_run,
    lead(run, 1, 99) OVER by_run AS next_run
FROM news
WINDOW by_run AS (PARTITION BY product_id ORDER BY run)
