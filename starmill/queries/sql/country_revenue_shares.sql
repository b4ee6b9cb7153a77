-- Each destination country's share of the revenue of all of them.
-- uses: sales
SELECT country_name, sum(s.revenue)::DECIMAL(28, 2) AS revenue,
    sum(s.revenue)::DOUBLE / nullif(sum(sum(s.revenue)) OVER (), 0)::DOUBLE AS share
FROM sales s
WHERE country_name IS NOT NULL
GROUP BY country_name
