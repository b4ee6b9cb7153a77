-- The six headline figures side by side.
-- uses: average_order_value, on_time_delivery_rate, average_delivery_delay, monthly_growth_rate
-- uses: yearly_growth_rate, churn_rate
SELECT DATE '2025-07-31' AS as_of,
    (SELECT k.average_order_value FROM average_order_value k) AS average_order_value,
    (SELECT k.on_time_delivery_rate FROM on_time_delivery_rate k) AS on_time_delivery_rate,
    (SELECT k.average_delivery_delay FROM average_delivery_delay k) AS average_delivery_delay,
    (SELECT k.monthly_growth_rate FROM monthly_growth_rate k) AS monthly_growth_rate,
    (SELECT k.yearly_growth_rate FROM yearly_growth_rate k) AS yearly_growth_rate,
    (SELECT k.churn_rate_percentage FROM churn_rate k) AS churn_rate_percentage
