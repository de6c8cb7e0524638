SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS distinct_rows, (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS extra_copies
UNION ALL SELECT 'raw_order_items' AS table_name, (SELECT count(*) FROM raw_order_items) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS distinct_rows, (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS extra_copies
UNION ALL SELECT 'raw_order_payments' AS table_name, (SELECT count(*) FROM raw_order_payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS distinct_rows, (SELECT count(*) FROM raw_order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS extra_copies
UNION ALL SELECT 'raw_order_reviews' AS table_name, (SELECT count(*) FROM raw_order_reviews) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS distinct_rows, (SELECT count(*) FROM raw_order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS extra_copies
UNION ALL SELECT 'raw_customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS distinct_rows, (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS extra_copies
UNION ALL SELECT 'raw_products' AS table_name, (SELECT count(*) FROM raw_products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS distinct_rows, (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS extra_copies
UNION ALL SELECT 'raw_sellers' AS table_name, (SELECT count(*) FROM raw_sellers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS distinct_rows, (SELECT count(*) FROM raw_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS extra_copies
UNION ALL SELECT 'raw_geolocation' AS table_name, (SELECT count(*) FROM raw_geolocation) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS distinct_rows, (SELECT count(*) FROM raw_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS extra_copies
UNION ALL SELECT 'raw_category_translation' AS table_name, (SELECT count(*) FROM raw_category_translation) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)) AS distinct_rows, (SELECT count(*) FROM raw_category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)) AS extra_copies
