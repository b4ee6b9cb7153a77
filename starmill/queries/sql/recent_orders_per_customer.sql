-- The orders of each customer who placed any in the last five calendar months.
-- uses: sold_orders
SELECT customer_id, count(*) AS order_count
FROM sold_orders
WHERE order_date > DATE '2025-02-28'
GROUP BY ALL
