-- The lines on which the fact after three runs differs from that of one full load.
-- uses: runs.daily, fact_versions, sales
SELECT coalesce(s.order_id, e.order_id) AS order_id,
    coalesce(s.source_product_id, e.source_product_id) AS source_product_id,
    CASE WHEN s.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'surplus'
        ELSE 'stale' END AS drift,
    CASE WHEN drift = 'stale' THEN concat_ws(',',
        if(s.customer_id IS DISTINCT FROM e.customer_id, 'customer_id', NULL),
        if(s.employee_id IS DISTINCT FROM e.employee_id, 'employee_id', NULL),
        if(s.shipper_id IS DISTINCT FROM e.shipper_id, 'shipper_id', NULL),
        if(s.product_id IS DISTINCT FROM e.product_id, 'product_id', NULL),
        if(upper(s.country_name) IS DISTINCT FROM upper(e.country_name), 'country_name', NULL),
        if(s.order_date IS DISTINCT FROM e.order_date, 'order_date', NULL),
        if(s.required_date IS DISTINCT FROM e.required_date, 'required_date', NULL),
        if(s.shipped_date IS DISTINCT FROM e.shipped_date, 'shipped_date', NULL),
        if(s.shipping_cost IS DISTINCT FROM e.shipping_cost, 'shipping_cost', NULL),
        if(s.unit_price IS DISTINCT FROM e.unit_price, 'unit_price', NULL),
        if(s.quantity IS DISTINCT FROM e.quantity, 'quantity', NULL),
        if(s.discount IS DISTINCT FROM e.discount, 'discount', NULL),
        if(s.revenue IS DISTINCT FROM e.revenue, 'revenue', NULL),
        if(s.delivery_status IS DISTINCT FROM e.delivery_status, 'delivery_status', NULL)
    ) END AS changed_columns,
    s.revenue AS stored_revenue, e.revenue AS expected_revenue
FROM (SELECT * FROM fact_versions WHERE is_valid) s
FULL JOIN sales e
    ON s.order_id = e.order_id AND s.source_product_id IS NOT DISTINCT FROM e.source_product_id
WHERE changed_columns IS DISTINCT FROM ''
