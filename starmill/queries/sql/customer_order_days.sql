-- The days on which each customer placed an order.
-- uses: sales
SELECT DISTINCT customer_id, order_date FROM sales
