-- Every way in which a country is written anywhere in the sources.
SELECT spelling
FROM (
    SELECT ship_country FROM src_orders
    UNION SELECT country FROM src_customers
    UNION SELECT country FROM src_employees
    UNION SELECT country FROM src_suppliers
) AS names(spelling)
WHERE spelling IS NOT NULL
