-- The stock in the current silver version of each product after three runs.
-- uses: runs.daily, product_states
SELECT product_id, units_in_stock, valid_from FROM product_states WHERE valid_flag
