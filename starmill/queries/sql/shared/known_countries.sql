-- The countries of one full load, each under its smallest spelling.
-- uses: order_survivors, customer_survivors, employee_survivors, supplier_survivors
SELECT upper(country) AS country_identity, min(country) AS country_name
FROM (
    SELECT country FROM customer_survivors
    UNION SELECT country FROM employee_survivors
    UNION SELECT country FROM supplier_survivors
    UNION SELECT ship_country FROM order_survivors WHERE order_date <= DATE '2025-07-31'
)
WHERE country IS NOT NULL
GROUP BY ALL
