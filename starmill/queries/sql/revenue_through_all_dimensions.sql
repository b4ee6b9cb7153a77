-- Revenue by an attribute of each dimension, joined to the stored fact by surrogate keys.
-- uses: sales
SELECT country_name, year(order_date)::INT AS year, c.contact_title AS customer_title, e.title,
    h.company_name, p.category_name, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM sales s
JOIN customer_survivors c USING (customer_id)
JOIN shipper_survivors h USING (shipper_id)
LEFT JOIN employee_survivors e USING (employee_id)
LEFT JOIN known_products p ON p.product_id = source_product_id
GROUP BY ALL
