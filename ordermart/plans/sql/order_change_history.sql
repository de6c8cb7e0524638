SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    valid_from, lead(valid_from) OVER w AS valid_to, CASE WHEN first THEN [] ELSE changed END AS changed
FROM (SELECT *, list_filter([CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END, CASE WHEN order_status IS DISTINCT FROM lag(order_status) OVER w THEN 'order_status' END, CASE WHEN order_purchase_timestamp IS DISTINCT FROM lag(order_purchase_timestamp) OVER w THEN 'order_purchase_timestamp' END, CASE WHEN order_approved_at IS DISTINCT FROM lag(order_approved_at) OVER w THEN 'order_approved_at' END, CASE WHEN order_delivered_carrier_date IS DISTINCT FROM lag(order_delivered_carrier_date) OVER w THEN 'order_delivered_carrier_date' END, CASE WHEN order_delivered_customer_date IS DISTINCT FROM lag(order_delivered_customer_date) OVER w THEN 'order_delivered_customer_date' END, CASE WHEN order_estimated_delivery_date IS DISTINCT FROM lag(order_estimated_delivery_date) OVER w THEN 'order_estimated_delivery_date' END], lambda c: c IS NOT NULL) AS changed,
        row_number() OVER w = 1 AS first
    FROM (WITH raw_orders AS (SELECT * REPLACE (order_id || '/' AS order_id) FROM main.raw_orders
            UNION ALL SELECT * EXCLUDE (src_line) REPLACE (order_id || '/' || src_line AS order_id) FROM raw_order_updates), {star_schema}
        SELECT * REPLACE (split_part(order_id, '/', 1) AS order_id), try_cast(nullif(split_part(order_id, '/', 2), '') AS BIGINT) AS valid_from FROM typed_orders)
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
WHERE first OR len(changed) > 0 WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
