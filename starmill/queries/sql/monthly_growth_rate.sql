-- The change from the second-newest month to July of the newest year.
-- uses: months
SELECT current_revenue, previous_revenue,
    concat(((sign(change) * sign(base) * ((20000 * abs(change) + abs(base))
        // nullif(2 * abs(base), 0)))::BIGINT * 0.01)::DECIMAL(18, 2), '%') AS monthly_growth_rate
FROM (
    SELECT now.revenue AS current_revenue, was.revenue AS previous_revenue,
        (100 * (now.revenue - was.revenue))::HUGEINT AS change,
        (100 * was.revenue)::HUGEINT AS base
    FROM months now JOIN months was ON was.row_num = 2
    WHERE now.month = (SELECT make_date(year(max(month)), 7, 1) FROM months)
)
