-- Where each supplier was based, from one edit until the day before the next.
-- uses: ranked_suppliers
SELECT supplier_id, city, valid_from,
    lead(valid_from - 1, 1, DATE '2099-12-31') OVER (PARTITION BY supplier_id ORDER BY valid_from)
        AS valid_to
FROM (
    SELECT *, coalesce(last_update, DATE '1937-01-01') AS valid_from
    FROM ranked_suppliers
    QUALIFY place = min(place) OVER (PARTITION BY supplier_id, valid_from)
)
