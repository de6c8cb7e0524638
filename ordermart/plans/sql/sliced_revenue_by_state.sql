SELECT c.customer_state AS state, count(*) AS orders,
    CAST(sum(CAST(f.total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value, avg(f.review_score) AS avg_review_score,
    avg(f.delivery_days) AS avg_delivery_days
FROM sliced_facts f JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.order_status = 'delivered' GROUP BY c.customer_state
