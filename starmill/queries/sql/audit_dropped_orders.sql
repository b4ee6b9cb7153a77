-- The orders that are not in the fact, and why.
-- uses: sales
SELECT order_id,
    CASE WHEN order_date IS NULL THEN 'no order date'
        WHEN order_date > DATE '2025-07-31' THEN 'future order date'
        WHEN order_date < DATE '1937-01-01' THEN 'order date before calendar'
        WHEN (required_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01') IS NOT TRUE
            THEN 'bad required date'
        WHEN c.customer_id IS NULL THEN 'unknown customer'
        WHEN c.country IS NULL THEN 'customer without country'
        ELSE 'unknown shipper' END AS reason,
    count(product_id) AS line_count,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS lost_revenue
FROM order_survivors o
LEFT JOIN customer_survivors c ON c.customer_id = o.customer_id
LEFT JOIN priced_lines USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM sales)
GROUP BY ALL
