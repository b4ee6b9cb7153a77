-- Every source line with the greatest date of its order.
SELECT *
FROM src_order_details
LEFT JOIN (SELECT order_id, max(order_date) AS order_date FROM src_orders GROUP BY ALL)
    USING (order_id)
