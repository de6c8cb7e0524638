SELECT customer_id, customer_zip_code_prefix, customer_state FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
