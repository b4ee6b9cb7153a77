-- The pairs of known products that share at least five orders.
-- uses: sales
WITH contents AS (
    SELECT order_id, p.product_id, count(*) OVER (PARTITION BY p.product_id) AS orders
    FROM sales JOIN known_products p ON p.product_id = source_product_id
)
SELECT *,
    pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b)
        AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_orders >= 5
