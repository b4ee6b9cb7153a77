-- The columns that must not be null: in bronze already, or only in a later layer.
WITH declared(entity, in_bronze, later) AS (VALUES
    ('orders', ['order_id'], ['customer_id', 'order_date']),
    ('order_details', ['order_id', 'product_id', 'unit_price', 'quantity'], ['discount']),
    ('customers', ['customer_id', 'company_name'], ['contact_name']),
    ('employees', ['employee_id', 'last_name', 'first_name'], []),
    ('products', ['product_id', 'product_name', 'discontinued'], []),
    ('suppliers', ['supplier_id', 'company_name'], ['contact_name']),
    ('shippers', ['shipper_id', 'company_name'], []),
    ('categories', ['category_id', 'category_name'], [])
)
SELECT entity, unnest(in_bronze) AS column_name, true AS in_bronze FROM declared
UNION ALL
SELECT entity, unnest(later), false FROM declared
