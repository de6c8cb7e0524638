SELECT order_month, order_status, count(*) AS orders,
    round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY order_month), 1) AS pct
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, order_status FROM typed_orders) GROUP BY order_month, order_status
