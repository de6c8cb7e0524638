SELECT 'raw' AS stage, 'raw_orders' AS table_name, count(*) AS rows FROM raw_orders
UNION ALL SELECT 'raw' AS stage, 'raw_order_items' AS table_name, count(*) AS rows FROM raw_order_items
UNION ALL SELECT 'raw' AS stage, 'raw_order_payments' AS table_name, count(*) AS rows FROM raw_order_payments
UNION ALL SELECT 'raw' AS stage, 'raw_order_reviews' AS table_name, count(*) AS rows FROM raw_order_reviews
UNION ALL SELECT 'raw' AS stage, 'raw_customers' AS table_name, count(*) AS rows FROM raw_customers
UNION ALL SELECT 'raw' AS stage, 'raw_products' AS table_name, count(*) AS rows FROM raw_products
UNION ALL SELECT 'raw' AS stage, 'raw_sellers' AS table_name, count(*) AS rows FROM raw_sellers
UNION ALL SELECT 'raw' AS stage, 'raw_geolocation' AS table_name, count(*) AS rows FROM raw_geolocation
UNION ALL SELECT 'raw' AS stage, 'raw_category_translation' AS table_name, count(*) AS rows FROM raw_category_translation
UNION ALL SELECT 'built', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'built', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'built', 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'built', 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'built', 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'built', 'order_items_detail', count(*) FROM order_items_detail
UNION ALL SELECT 'total', 'warehouse', (SELECT count(*) FROM dim_products) + (SELECT count(*) FROM dim_customers) + (SELECT count(*) FROM dim_sellers) + (SELECT count(*) FROM dim_geography) + (SELECT count(*) FROM fact_orders) + (SELECT count(*) FROM order_items_detail)
