SELECT count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
    CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) END AS late_pct
FROM fact_orders WHERE delivery_days IS NOT NULL
