-- The twelve-month rule applied to every customer at every month end.
-- uses: sales
WITH month_ends AS (
    SELECT last_day(month::DATE) AS month_end
    FROM generate_series(DATE '2021-12-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months(month)
), standing AS (
    SELECT month_end, customer_id, max(order_date) <= month_end - INTERVAL 12 MONTH AS gone
    FROM month_ends JOIN (SELECT DISTINCT customer_id, order_date FROM sales)
        ON order_date <= month_end
    GROUP BY month_end, customer_id
), compared AS (
    SELECT *, lag(gone, 1, false) OVER (PARTITION BY customer_id ORDER BY month_end) AS was_gone
    FROM standing
)
SELECT month_end, count(customer_id) AS buyers, count(*) FILTER (gone) AS churned,
    count(*) FILTER (gone AND NOT was_gone) AS newly_churned,
    count(*) FILTER (was_gone AND NOT gone) AS won_back
FROM month_ends LEFT JOIN compared USING (month_end)
WHERE month_end >= DATE '2022-01-01'
GROUP BY month_end
