-- The surviving lines with their revenue.
-- uses: line_survivors
SELECT order_id, product_id, unit_price, quantity, coalesce(l.discount, 0) AS discount,
    round(unit_price::DECIMAL(24, 2) * quantity * (1 - coalesce(l.discount, 0)), 2) AS revenue
FROM line_survivors l
