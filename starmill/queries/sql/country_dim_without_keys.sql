-- The countries after three runs, but for their surrogate keys, whose order is free.
-- uses: runs.daily, country_spellings
SELECT country_name, run_date AS added_on FROM country_spellings JOIN runs ON run = country_run
