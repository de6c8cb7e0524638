SELECT payment_type, orders, avg_paid, avg_installments,
    CASE WHEN base <> 0 THEN 100.0 * (avg_paid / base - 1) END AS pct_vs_baseline
FROM (SELECT *, max(CASE WHEN payment_type = 'boleto' THEN avg_paid END) OVER () AS base FROM (
    SELECT payment_type, count(*) AS orders, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(payment_value), 0) AS avg_paid,
        avg(payment_installments) AS avg_installments
    FROM delivered_orders GROUP BY payment_type))
