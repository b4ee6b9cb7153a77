-- Revenue per year in the stored fact after three runs. Renewed lines count once.
-- uses: runs.daily, fact_versions
SELECT year(order_date)::INT AS year, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM fact_versions
WHERE is_valid
GROUP BY ALL
