SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT l.order_id) AS orders,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(l.price), 0) AS avg_item_price
FROM sliced_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
WHERE l.order_status = 'delivered' GROUP BY s.seller_id, s.seller_city, s.seller_state
