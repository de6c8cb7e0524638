SELECT order_id, customer_id, order_month FROM fact_orders f WHERE order_status = 'delivered'
AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = f.customer_id)
