-- Each customer's scores and segment in each fresh load.
-- uses: sales_by_load
WITH scores AS (
    SELECT loaded_on, customer_id, (loaded_on - max(order_date))::INT AS recency,
        count(*) AS frequency, sum(revenue)::DECIMAL(28, 2) AS monetary
    FROM sales_by_load
    GROUP BY loaded_on, customer_id
), compared AS (
    SELECT *,
        ceil(avg(recency) OVER everyone)::BIGINT AS avg_days,
        ceil(avg(frequency) OVER everyone)::BIGINT AS avg_freq,
        ceil(avg(monetary) OVER everyone)::BIGINT AS avg_money
    FROM scores
    WINDOW everyone AS (PARTITION BY loaded_on)
)
SELECT compared.*, coalesce(named.segment, 'Other') AS segment_name
FROM compared
LEFT JOIN (VALUES
    (true, true, true, 'Loyal Top Spenders'),
    (false, true, true, 'Dormant Customers'),
    (false, false, true, 'Dormant Customers'),
    (false, true, false, 'Frequent Buyers'),
    (false, false, false, 'Occasional Buyers')
) AS named(recent, frequent, big, segment)
    ON recent = (recency <= avg_days)
    AND frequent = (frequency >= avg_freq)
    AND big = (monetary >= avg_money)
