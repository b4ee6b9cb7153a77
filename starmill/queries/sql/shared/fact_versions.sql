-- The versions of the fact in natural values. One is current from its run until before its
-- next_run. dimension_versions are the from_run of its customer, employee, shipper and product.
-- uses: order_states, line_states, customer_versions, employee_versions, product_versions
-- uses: shipper_versions
WITH snapshots AS (
    SELECT run, run_date, o.order_id, l.product_id AS source_product_id, c.customer_id,
        coalesce(e.employee_id, 0) AS employee_id, h.shipper_id,
        coalesce(p.product_id, 0) AS product_id, k.country_name, o.order_date, required_date,
        CASE WHEN o.shipped_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
            THEN o.shipped_date ELSE DATE '2099-12-31' END AS shipped_date,
        freight AS shipping_cost,
        CAST(coalesce(l.unit_price, 0) AS DECIMAL(12, 2)) AS unit_price,
        coalesce(l.quantity, 0) AS quantity,
        CAST(coalesce(l.discount, 0) AS DECIMAL(5, 4)) AS discount,
        CAST(coalesce(round(l.unit_price::DECIMAL(24, 2) * l.quantity * (1 - l.discount), 2), 0)
            AS DECIMAL(18, 2)) AS revenue,
        CASE WHEN o.shipped_date <= required_date THEN 'On Time'
            WHEN o.shipped_date = DATE '2099-12-31' THEN 'Not Delivered'
            ELSE 'Delayed' END AS delivery_status,
        [c.from_run, e.from_run, h.from_run, p.from_run] AS dimension_versions
    FROM order_states o
    JOIN runs ON run >= o.from_run AND run < o.next_run
    JOIN customer_versions c
        ON c.customer_id = o.customer_id AND run >= c.from_run AND run < c.next_run
    JOIN shipper_versions h
        ON h.shipper_id = o.ship_via AND run >= h.from_run AND run < h.next_run
    LEFT JOIN employee_versions e
        ON e.employee_id = o.employee_id AND run >= e.from_run AND run < e.next_run
    LEFT JOIN line_states l
        ON l.order_id = o.order_id AND run >= l.from_run AND run < l.next_run
    LEFT JOIN product_versions p
        ON p.product_id = l.product_id AND run >= p.from_run AND run < p.next_run
    LEFT JOIN country_spellings k ON k.country_identity = upper(o.ship_country)
    WHERE o.order_date >= DATE '1937-01-01'
        AND required_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
), compared AS (
    SELECT *,
        row(dimension_versions, customer_id, employee_id, shipper_id, product_id, country_name,
            order_date, required_date, shipped_date, shipping_cost, unit_price, quantity,
            discount) AS content,
        CASE WHEN source_product_id IS NULL
            THEN min(run) FILTER (source_product_id IS NOT NULL) OVER (PARTITION BY order_id)
        END AS run_with_lines
    FROM snapshots
), news AS (
    SELECT * FROM compared
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY order_id, source_product_id ORDER BY run)
), chained AS (
    SELECT * EXCLUDE (run, run_date, content, run_with_lines),
        CASE WHEN lag(run) OVER by_run IS NULL THEN order_date ELSE run_date END AS valid_from,
        run AS from_run,
        coalesce(lead(run) OVER by_run, run_with_lines, 99) AS next_run
    FROM news
    WINDOW by_run AS (PARTITION BY order_id, source_product_id ORDER BY run)
)
SELECT chained.*, coalesce(run_date - 1, DATE '2099-12-31') AS valid_to, run IS NULL AS is_valid
FROM chained LEFT JOIN runs ON run = next_run
