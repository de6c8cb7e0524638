SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customers d2 WHERE d2.customer_id = d.customer_id)) AS distinct_rows
FROM dim_customers d GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_sellers' AS table_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_sellers d2 WHERE d2.seller_id = d.seller_id)) AS distinct_rows
FROM dim_sellers d GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products d2 WHERE d2.product_id = d.product_id)) AS distinct_rows
FROM dim_products d GROUP BY product_id HAVING count(*) > 1
