SELECT order_month, count(*) AS orders,
    CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(CAST(freight AS DECIMAL(18,2))) AS DOUBLE) AS freight,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(total_value), 0) AS avg_order_value,
    avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM sliced_facts WHERE order_status = 'delivered' GROUP BY order_month
