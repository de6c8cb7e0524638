SELECT (SELECT count(DISTINCT category) FROM dim_products) AS categories, (SELECT count(DISTINCT customer_state) FROM dim_customers) AS customer_states
