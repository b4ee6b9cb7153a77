-- The day on which each known employee last took an order.
-- uses: sales
SELECT o.employee_id, max(o.order_date) AS latest_sale
FROM sales JOIN order_survivors o USING (order_id)
WHERE o.employee_id IN (FROM known_employees)
GROUP BY ALL
