-- Products still on sale whose stock is at or below its reorder level, with none on order.
-- uses: product_survivors
SELECT product_id, units_in_stock, reorder_level
FROM product_survivors
WHERE discontinued <> 1 AND units_on_order = 0 AND units_in_stock <= reorder_level
