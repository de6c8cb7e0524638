SELECT order_id, delivery_days, estimated_days, delivery_delta, delivered_late FROM fact_orders
