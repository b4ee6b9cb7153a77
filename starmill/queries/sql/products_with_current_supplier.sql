-- Each current silver product, with its supplier's current name if the supplier is known.
-- uses: runs.daily, product_states, supplier_states
SELECT product_id, p.supplier_id, company_name
FROM product_states p
LEFT JOIN supplier_states s ON s.supplier_id = p.supplier_id AND s.valid_flag
WHERE p.valid_flag
