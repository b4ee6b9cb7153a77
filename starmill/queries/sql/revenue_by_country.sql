-- Revenue per destination country.
-- uses: sales
SELECT country_name, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales
WHERE country_name IS NOT NULL
GROUP BY ALL
