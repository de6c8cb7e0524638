SELECT c.customer_state AS state, g.lat, g.lng, count(*) AS orders,
    CAST(sum(CAST(f.total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM sliced_facts f JOIN dim_customers c ON c.customer_id = f.customer_id
JOIN dim_geography g ON g.zip_code_prefix = c.customer_zip_code_prefix
WHERE f.order_status = 'delivered' GROUP BY c.customer_state, g.lat, g.lng
