-- The source lines widened to the columns of bronze, with the order date still null.
SELECT *, NULL::DATE AS order_date FROM src_order_details
