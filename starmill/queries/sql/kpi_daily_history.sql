-- All ten KPIs over the fact rows that were current after each of three runs.
-- uses: runs.daily, fact_versions
WITH held AS (
    SELECT run, run_date, f.*, c.next_run > run AS is_current_customer,
        if(p.next_run > run, product_name, NULL) AS product_name
    FROM fact_versions f
    JOIN runs ON run >= f.from_run AND run < f.next_run
    JOIN customer_versions c ON c.customer_id = f.customer_id AND c.from_run = dimension_versions[1]
    LEFT JOIN product_versions p
        ON p.product_id = f.product_id AND p.from_run = dimension_versions[4]
), scores AS (
    SELECT run, run_date - max(order_date) AS recency, count(*) AS frequency,
        sum(revenue) AS monetary, max(order_date) <= run_date - INTERVAL 12 MONTH AS has_churned
    FROM held WHERE is_current_customer GROUP BY run, run_date, customer_id
), compared AS (
    SELECT *, recency <= ceil(avg(recency) OVER everyone) AS recent,
        frequency >= ceil(avg(frequency) OVER everyone) AS frequent,
        monetary >= ceil(avg(monetary) OVER everyone) AS big
    FROM scores WINDOW everyone AS (PARTITION BY run)
), periods AS (
    SELECT run, run_date, unit, date_trunc(unit, order_date) AS period, sum(revenue) AS revenue,
        row_number() OVER (PARTITION BY run, unit ORDER BY period DESC) AS place,
        max(year(period)) OVER (PARTITION BY run) AS newest_year
    FROM held, (VALUES ('month'), ('year')) AS units(unit)
    GROUP BY run, run_date, unit, period
), ratios(run, kpi, top, bottom, factor) AS (
    SELECT run, 'average_order_value', sum(revenue), count(DISTINCT order_id), 1
    FROM held GROUP BY run
    UNION ALL
    SELECT run, 'on_time_delivery_rate',
        count(DISTINCT order_id) FILTER (delivery_status = 'On Time'), count(DISTINCT order_id), 100
    FROM held WHERE delivery_status <> 'Not Delivered' GROUP BY run
    UNION ALL
    SELECT run, 'average_delivery_delay', sum(shipped_date - required_date)::BIGINT,
        count(DISTINCT order_id), 1
    FROM held WHERE delivery_status = 'Delayed' GROUP BY run
    UNION ALL
    SELECT run, unit || 'ly_growth_rate', 100 * (now.revenue - was.revenue), was.revenue, 1
    FROM periods now JOIN periods was USING (run, run_date, unit)
    WHERE was.place = 2 AND year(now.period) = now.newest_year
        AND (unit = 'year' OR month(now.period) = month(run_date))
    UNION ALL
    SELECT run, 'churn_rate',
        100 * (SELECT count(*) FROM scores WHERE scores.run = runs.run AND has_churned), count(*), 1
    FROM customer_versions JOIN runs ON run >= from_run AND run < next_run GROUP BY run
), figures(run, kpi, member, value) AS (
    SELECT run, kpi, NULL, factor * 0.01 * (sign(top) * sign(bottom) * (
        (20000 * abs(top) + 100 * abs(bottom))::HUGEINT // nullif(200 * abs(bottom), 0)::HUGEINT
    ))::BIGINT
    FROM (
        SELECT run, unnest(['average_order_value', 'on_time_delivery_rate', 'average_delivery_delay',
            'monthly_growth_rate', 'yearly_growth_rate', 'churn_rate']) AS kpi
        FROM runs
    ) LEFT JOIN ratios USING (run, kpi)
    UNION ALL
    SELECT run, 'customer_lifetime_value', customer_id, sum(revenue) FROM held GROUP BY ALL
    UNION ALL
    SELECT run, 'revenue_by_country', country_name, sum(revenue)
    FROM held WHERE country_name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT run, 'revenue_by_product', product_name, sum(revenue)
    FROM held WHERE product_name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT run, 'revenue_by_segment',
        CASE WHEN recent THEN if(frequent AND big, 'Loyal Top Spenders', 'Other')
            WHEN big THEN 'Dormant Customers'
            ELSE if(frequent, 'Frequent Buyers', 'Occasional Buyers') END,
        sum(monetary)
    FROM compared GROUP BY ALL
)
SELECT run_date, kpi, member, value::DECIMAL(28, 2) AS value FROM figures JOIN runs USING (run)
