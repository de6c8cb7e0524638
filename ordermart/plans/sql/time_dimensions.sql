SELECT order_id, order_date, order_month, order_dow, order_hour FROM fact_orders
