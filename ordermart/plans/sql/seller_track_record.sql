, sold AS (SELECT DISTINCT o.order_id, i.seller_id, o.order_purchase_timestamp AS bought, o.order_delivered_customer_date AS arrived, o.delivered_late,
        o.order_status = 'delivered' AND o.delivery_days IS NOT NULL AS counts
    FROM fact_orders o JOIN raw_order_items i ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL)
SELECT a.order_id, a.seller_id, coalesce(any_value(d.past), 0) AS past_orders, any_value(d.late_pct) AS past_late_pct, any_value(r.score) AS past_review_score
FROM sold a
LEFT JOIN (SELECT a.order_id, a.seller_id, count(*) AS past, round(100.0 * count(*) FILTER (WHERE b.delivered_late) / count(*), 1) AS late_pct
    FROM sold a JOIN sold b ON b.seller_id = a.seller_id AND b.order_id <> a.order_id AND b.counts AND b.arrived < a.bought GROUP BY ALL) d ON d.order_id = a.order_id AND d.seller_id = a.seller_id
LEFT JOIN (SELECT a.order_id, a.seller_id, avg(v.review_score) AS score
    FROM sold a JOIN sold b ON b.seller_id = a.seller_id AND b.order_id <> a.order_id JOIN typed_reviews v ON v.order_id = b.order_id AND v.review_creation_date < a.bought GROUP BY ALL) r ON r.order_id = a.order_id AND r.seller_id = a.seller_id
WHERE a.bought IS NOT NULL GROUP BY a.order_id, a.seller_id
