SELECT l.seller_id, count(DISTINCT l.order_id) AS orders,
    count(DISTINCT CASE WHEN f.delivered_late THEN l.order_id END) AS late_orders,
    round(100.0 * count(DISTINCT CASE WHEN f.delivered_late THEN l.order_id END) / count(DISTINCT l.order_id), 1) AS late_pct
FROM delivered_lines l JOIN fact_orders f ON f.order_id = l.order_id WHERE f.delivery_days IS NOT NULL GROUP BY l.seller_id
