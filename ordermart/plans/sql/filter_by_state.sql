SELECT f.order_id, f.customer_id, s.customer_state, f.order_status, f.order_month, f.total_value
FROM fact_orders f JOIN (SELECT customer_id, min(customer_state) AS customer_state FROM dim_customers
    WHERE customer_state IN ('SA') GROUP BY customer_id) s ON s.customer_id = f.customer_id
