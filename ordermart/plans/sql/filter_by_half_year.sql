SELECT order_id, customer_id, order_status, order_month, total_value FROM fact_orders
WHERE order_month BETWEEN '2020-07' AND '2020-12'
