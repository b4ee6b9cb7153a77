-- Orders by the weekdays on which they were placed, due and shipped, from the calendar.
-- uses: sold_orders
SELECT rpad(dayname(order_date), 9, ' ') AS order_day,
    rpad(dayname(required_date), 9, ' ') AS required_day,
    rpad(dayname(shipped_date), 9, ' ') AS shipped_day, count(*) AS order_count
FROM sold_orders
WHERE shipped_date <> DATE '2099-12-31'
GROUP BY ALL
