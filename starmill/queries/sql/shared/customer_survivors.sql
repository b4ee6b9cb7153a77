-- The row that stands for each customer.
-- uses: ranked_customers
SELECT * EXCLUDE (place) FROM ranked_customers WHERE place = 1
