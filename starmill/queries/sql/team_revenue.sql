-- Revenue summed over everyone who reaches an employee.
-- uses: superiors, sales
SELECT superior AS employee_id, count(*) AS team_size,
    coalesce(sum(sold) FILTER (s.employee_id = superior), 0)::DECIMAL(28, 2) AS own_revenue,
    coalesce(sum(sold), 0)::DECIMAL(28, 2) AS team_revenue
FROM superiors s
LEFT JOIN (
    SELECT o.employee_id, sum(revenue) AS sold
    FROM sales JOIN order_survivors o USING (order_id)
    WHERE o.employee_id IN (FROM known_employees)
    GROUP BY ALL
) USING (employee_id)
GROUP BY superior
