-- The declared width of each text column, in whichever table it stands.
SELECT max_length, unnest(names) AS column_name
FROM (VALUES
    (4, ['extension']),
    (5, ['customer_id']),
    (10, ['first_name', 'postal_code', 'ship_postal_code']),
    (15, ['category_name', 'city', 'region', 'country', 'ship_city', 'ship_region',
        'ship_country']),
    (20, ['last_name', 'quantity_per_unit']),
    (24, ['phone', 'fax', 'home_phone']),
    (25, ['title_of_courtesy']),
    (30, ['contact_name', 'contact_title', 'title']),
    (40, ['company_name', 'product_name', 'ship_name']),
    (60, ['address', 'ship_address']),
    (255, ['photo_path'])
) AS declared(max_length, names)
