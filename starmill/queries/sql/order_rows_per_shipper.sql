-- The source order rows that name each shipper, and how many of them have a shipping date.
SELECT ship_via, count(*) AS order_rows, count(shipped_date) AS shipped
FROM src_orders
GROUP BY ship_via
