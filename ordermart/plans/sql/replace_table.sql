SELECT 'fact_orders' AS table_name, count(*) AS rows FROM fact_orders
