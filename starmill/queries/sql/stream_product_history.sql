-- One version per product and effective date.
-- uses: ranked_products
SELECT * EXCLUDE (last_update, received_date, place),
    coalesce(lead(valid_from) OVER later - 1, DATE '2099-12-31') AS valid_to,
    lead(valid_from) OVER later IS NULL AS valid_flag
FROM (
    SELECT *, coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM ranked_products
    QUALIFY place = min(place) OVER (PARTITION BY product_id, valid_from)
)
WINDOW later AS (PARTITION BY product_id ORDER BY valid_from)
