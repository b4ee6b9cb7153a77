-- Each rejected line beside its survivor.
-- uses: line_survivors
SELECT order_id, product_id, rejected.unit_price, rejected.quantity, rejected.discount, order_date,
    'Duplicated Order' AS rejection_reason, kept.unit_price AS kept_unit_price,
    kept.quantity AS kept_quantity, kept.discount AS kept_discount
FROM ranked_order_details rejected
JOIN line_survivors kept USING (order_id, product_id)
LEFT JOIN (SELECT order_id, max(order_date) AS order_date FROM src_orders GROUP BY ALL)
    USING (order_id)
WHERE place > 1
