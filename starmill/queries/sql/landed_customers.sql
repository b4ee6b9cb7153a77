-- The customers as a full extract lands them, repeated rows included.
SELECT * FROM src_customers
