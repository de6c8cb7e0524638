SELECT state, count(*) AS delivered_orders, count(*) FILTER (WHERE delivered_late) AS late_orders,
    round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) AS late_pct
FROM state_pairs WHERE delivery_days IS NOT NULL GROUP BY state
