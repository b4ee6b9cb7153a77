-- Each customer's latest order date.
-- uses: sales
SELECT customer_id, max(order_date) AS last_order FROM sales GROUP BY ALL
