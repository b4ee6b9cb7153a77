-- Every silver version of every product after three runs.
-- uses: runs.daily, product_states
SELECT * EXCLUDE (from_run, next_run) FROM product_states
