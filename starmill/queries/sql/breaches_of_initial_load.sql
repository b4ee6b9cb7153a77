-- The required columns and widths that an initial load reports as broken, in any layer.
-- uses: runs.full, breaches
SELECT * EXCLUDE (run_date) FROM breaches
