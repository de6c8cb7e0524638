SELECT p.category, count(*) AS items, count(f.review_score) AS reviewed_items, avg(f.review_score) AS avg_review_score
FROM delivered_lines l JOIN dim_products p ON p.product_id = l.product_id LEFT JOIN fact_orders f ON f.order_id = l.order_id
GROUP BY p.category
