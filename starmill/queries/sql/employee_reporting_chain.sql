-- The last employee of each chain, if it has one.
-- uses: superiors
SELECT employee_id,
    CASE WHEN NOT bool_or(is_last) THEN 'cycle'
        WHEN bool_or(next_up IS NULL) THEN 'top'
        ELSE 'broken' END AS chain_end,
    max(superior) FILTER (is_last) AS top_employee_id,
    CASE WHEN bool_or(is_last) THEN count(*) - 1 END::INT AS depth
FROM (
    SELECT *, next_up IS NULL OR next_up NOT IN (SELECT employee_id FROM src_employees) AS is_last
    FROM superiors
)
GROUP BY employee_id
