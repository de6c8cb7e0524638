SELECT p.category, l.order_month, count(*) AS items_sold, CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM delivered_lines l JOIN dim_products p ON p.product_id = l.product_id GROUP BY p.category, l.order_month
