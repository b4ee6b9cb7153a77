-- Each line with its revenue: price times quantity less discount, rounded to cents.
-- uses: sales
SELECT order_id, source_product_id, unit_price, quantity, discount, revenue
FROM sales
WHERE source_product_id IS NOT NULL
