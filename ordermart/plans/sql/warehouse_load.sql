SELECT 'dim_products' AS table_name, count(*) AS rows FROM dim_products
UNION ALL SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'dim_sellers' AS table_name, count(*) AS rows FROM dim_sellers
UNION ALL SELECT 'dim_geography' AS table_name, count(*) AS rows FROM dim_geography
UNION ALL SELECT 'fact_orders' AS table_name, count(*) AS rows FROM fact_orders
UNION ALL SELECT 'order_items_detail' AS table_name, count(*) AS rows FROM order_items_detail
