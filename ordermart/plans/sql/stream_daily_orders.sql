SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(*) AS orders,
    count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders
FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
