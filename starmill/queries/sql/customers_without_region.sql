-- The customers whose region is missing or marked as wrong.
-- uses: customer_survivors
SELECT customer_id, region, country
FROM customer_survivors
WHERE coalesce(region, 'IncorrectRegion') = 'IncorrectRegion'
