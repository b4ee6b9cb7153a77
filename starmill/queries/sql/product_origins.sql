-- The company and country that supply each product whose supplier is known.
-- uses: product_survivors, supplier_survivors
SELECT product_id, supplier_id, company_name, country
FROM product_survivors JOIN supplier_survivors USING (supplier_id)
