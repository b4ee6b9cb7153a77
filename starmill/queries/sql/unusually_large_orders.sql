-- The orders worth more than five times their customer's average order.
-- uses: sold_orders
SELECT order_id, customer_id, o.revenue::DECIMAL(28, 2) AS revenue
FROM sold_orders o
WINDOW theirs AS (PARTITION BY customer_id)
QUALIFY o.revenue * count(*) OVER theirs > 5 * sum(o.revenue) OVER theirs
