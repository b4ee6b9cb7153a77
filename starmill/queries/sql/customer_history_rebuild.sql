-- The complete customer history.
-- uses: customer_history
SELECT * FROM customer_history
