-- The number of orders of every current customer, 0 for those who never ordered.
-- uses: sold_orders
SELECT customer_id, count(order_id) AS order_count
FROM customer_survivors LEFT JOIN sold_orders USING (customer_id)
WHERE country IS NOT NULL
GROUP BY customer_id
