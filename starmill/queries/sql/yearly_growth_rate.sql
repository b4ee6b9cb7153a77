-- The change between the two newest years.
-- uses: years
SELECT current_year, previous_year, current_revenue, previous_revenue,
    concat(((sign(change) * sign(base) * ((20000 * abs(change) + abs(base))
        // nullif(2 * abs(base), 0)))::BIGINT * 0.01)::DECIMAL(18, 2), '%') AS yearly_growth_rate
FROM (
    SELECT now.year AS current_year, was.year AS previous_year,
        now.revenue AS current_revenue, was.revenue AS previous_revenue,
        (100 * (now.revenue - was.revenue))::HUGEINT AS change,
        (100 * was.revenue)::HUGEINT AS base
    FROM years now JOIN years was ON was.row_num = now.row_num + 1
    WHERE now.row_num = 1
)
