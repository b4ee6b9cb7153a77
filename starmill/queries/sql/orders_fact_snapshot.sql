-- The fact of one full load.
-- uses: sales
SELECT * FROM sales
