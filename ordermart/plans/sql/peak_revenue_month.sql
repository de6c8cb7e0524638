SELECT m.order_month, m.revenue, d.late_pct FROM (
    SELECT order_month, revenue FROM (SELECT order_month, count(*) AS orders,
    CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(CAST(freight AS DECIMAL(18,2))) AS DOUBLE) AS freight,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(total_value), 0) AS avg_order_value,
    avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM fact_orders WHERE order_status = 'delivered' GROUP BY order_month) WHERE order_month IS NOT NULL AND revenue IS NOT NULL
    ORDER BY revenue DESC, order_month LIMIT 1) m
LEFT JOIN (SELECT order_month, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
    avg(estimated_days) AS avg_estimated_days, avg(delivery_delta) AS avg_delta,
    count(*) FILTER (WHERE delivered_late) AS late_orders,
    round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) AS late_pct
FROM fact_orders WHERE order_status = 'delivered' AND delivery_days IS NOT NULL GROUP BY order_month) d ON d.order_month = m.order_month
