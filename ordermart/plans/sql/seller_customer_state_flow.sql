SELECT s.seller_state, c.customer_state, count(*) AS lines, CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    avg(f.delivery_days) AS avg_delivery_days
FROM delivered_lines l
JOIN dim_sellers s ON s.seller_id = l.seller_id
JOIN dim_customers c ON c.customer_id = l.customer_id
LEFT JOIN fact_orders f ON f.order_id = l.order_id
GROUP BY s.seller_state, c.customer_state
