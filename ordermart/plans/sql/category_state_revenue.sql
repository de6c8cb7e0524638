SELECT p.category, c.customer_state AS state, count(*) AS items_sold, CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM delivered_lines l JOIN dim_products p ON p.product_id = l.product_id JOIN dim_customers c ON c.customer_id = l.customer_id
GROUP BY p.category, c.customer_state
