-- Revenue per order year.
-- uses: years
SELECT year, revenue FROM years
