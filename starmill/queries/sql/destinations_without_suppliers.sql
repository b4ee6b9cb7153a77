-- The destination countries in which no supplier is based, in whatever case it is written.
-- uses: supplier_survivors
SELECT min(ship_country) AS country_name
FROM src_orders ANTI JOIN supplier_survivors ON upper(country) = upper(ship_country)
WHERE ship_country IS NOT NULL
GROUP BY upper(ship_country)
