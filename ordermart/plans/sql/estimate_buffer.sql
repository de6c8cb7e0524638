SELECT order_month, avg_estimated_days, avg_delivery_days,
    CASE WHEN avg_delivery_days <> 0 THEN avg_estimated_days / avg_delivery_days END AS buffer_ratio
FROM (SELECT order_month, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
    avg(estimated_days) AS avg_estimated_days, avg(delivery_delta) AS avg_delta,
    count(*) FILTER (WHERE delivered_late) AS late_orders,
    round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) AS late_pct
FROM fact_orders WHERE order_status = 'delivered' AND delivery_days IS NOT NULL GROUP BY order_month)
