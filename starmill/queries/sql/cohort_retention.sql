-- Customers and revenue by cohort and months since.
-- uses: sales
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM sales GROUP BY customer_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
), monthly AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM sales JOIN sized USING (customer_id)
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(28, 2)
        AS cumulative_revenue
FROM monthly
