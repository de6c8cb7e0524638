, routed AS (SELECT DISTINCT s.seller_state, c.customer_state, o.order_id, o.delivery_days, o.estimated_days, o.delivered_late
    FROM delivered_orders o JOIN raw_order_items i ON i.order_id = o.order_id JOIN raw_sellers s ON s.seller_id = i.seller_id
    JOIN raw_customers c ON c.customer_id = o.customer_id WHERE o.delivery_days IS NOT NULL AND o.estimated_days IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS orders, avg(estimated_days) AS avg_promised_days,
    round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) AS current_late_pct,
    min(delivery_days) FILTER (WHERE 10 * slower <= total) AS proposed_days
FROM (SELECT *, count(*) OVER (PARTITION BY seller_state, customer_state) AS total,
        count(*) OVER (PARTITION BY seller_state, customer_state) - count(*) OVER (PARTITION BY seller_state, customer_state ORDER BY delivery_days) AS slower FROM routed)
GROUP BY seller_state, customer_state
