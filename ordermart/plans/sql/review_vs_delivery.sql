SELECT CASE WHEN avg_delivery_days < 10 THEN 'fast' ELSE 'slow' END AS band, count(*) AS states,
    min(avg_review_score) AS min_review_score, avg(avg_review_score) AS avg_review_score, max(avg_review_score) AS max_review_score
FROM (SELECT c.customer_state AS state, count(*) AS orders,
    CAST(sum(CAST(f.total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value, avg(f.review_score) AS avg_review_score,
    avg(f.delivery_days) AS avg_delivery_days
FROM fact_orders f JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.order_status = 'delivered' GROUP BY c.customer_state) WHERE avg_delivery_days IS NOT NULL GROUP BY 1
