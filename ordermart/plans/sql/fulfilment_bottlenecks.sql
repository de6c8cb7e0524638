, limits AS (SELECT order_id, max(CASE WHEN regexp_full_match(trim(shipping_limit_date, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(trim(shipping_limit_date, ' 	
') AS TIMESTAMP) END) AS shipping_limit
    FROM raw_order_items GROUP BY order_id)
SELECT order_month, delivered_late, count(*) AS orders,
    median(epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 86400 AS approval_days,
    median(epoch(order_delivered_carrier_date) - epoch(order_approved_at)) / 86400 AS handling_days,
    median(epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)) / 86400 AS transit_days,
    count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit) AS late_handovers
FROM delivered_orders LEFT JOIN limits USING (order_id) WHERE delivery_days IS NOT NULL GROUP BY order_month, delivered_late
