SELECT o.order_id, o.order_status, CAST(coalesce(l.due, 0) AS DOUBLE) AS due, CAST(coalesce(p.paid, 0) AS DOUBLE) AS paid,
    CAST(coalesce(p.paid, 0) - coalesce(l.due, 0) AS DOUBLE) AS difference
FROM raw_orders o
LEFT JOIN (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(18,2)), 0) + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS due
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM raw_order_items) GROUP BY order_id) l ON l.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM raw_order_payments GROUP BY order_id) p ON p.order_id = o.order_id
WHERE coalesce(p.paid, 0) <> coalesce(l.due, 0)
