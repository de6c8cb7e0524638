SELECT p.category, count(*) AS items_sold, CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(l.price), 0) AS avg_price
FROM sliced_lines l JOIN dim_products p ON p.product_id = l.product_id
WHERE l.order_status = 'delivered' GROUP BY p.category
