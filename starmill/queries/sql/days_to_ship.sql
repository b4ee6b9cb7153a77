-- How many shipped orders took each number of days.
-- uses: sold_orders
SELECT (shipped_date - order_date)::INT AS days, count(*) AS order_count
FROM sold_orders
WHERE shipped_date <> DATE '2099-12-31'
GROUP BY ALL
