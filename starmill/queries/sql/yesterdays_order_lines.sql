-- The lines that today's extract lands: those of the orders dated yesterday.
-- uses: runs.daily, extracted_order_details
SELECT order_id, product_id, unit_price, quantity, discount, received_date, order_date
FROM extracted_order_details
WHERE run = 3
