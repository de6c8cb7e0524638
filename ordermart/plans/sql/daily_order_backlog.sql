, kept AS (SELECT * FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM kept)
SELECT day, count(*) FILTER (WHERE opened AND NOT carried AND NOT approved) AS to_approve, count(*) FILTER (WHERE opened AND NOT carried AND approved) AS to_hand_over,
    count(*) FILTER (WHERE opened AND carried) AS in_transit, count(*) FILTER (WHERE opened AND coalesce(order_estimated_delivery_date < day + 1, false)) AS overdue
FROM (SELECT day, order_estimated_delivery_date, order_purchase_timestamp < day + 1 AND NOT coalesce(order_delivered_customer_date < day + 1, false) AS opened,
        coalesce(order_delivered_carrier_date < day + 1, false) AS carried, coalesce(order_approved_at < day + 1, false) AS approved FROM days CROSS JOIN kept)
GROUP BY day
