SELECT state, count(*) AS orders, CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    100.0 * CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(CAST(sum(sum(CAST(total_value AS DECIMAL(18,2)))) OVER () AS DOUBLE), 0) AS revenue_share_pct,
    avg(delivery_days) AS avg_delivery_days,
    sum(sum(delivery_days)) OVER () / nullif(sum(count(delivery_days)) OVER (), 0) AS national_avg_delivery_days
FROM state_pairs GROUP BY state
