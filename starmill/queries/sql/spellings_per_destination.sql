-- In how many different cases each destination country is written.
SELECT upper(ship_country) AS destination, count(DISTINCT ship_country) AS spellings,
    count(*) AS order_rows
FROM src_orders
WHERE ship_country IS NOT NULL
GROUP BY ALL
