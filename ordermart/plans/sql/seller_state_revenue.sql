SELECT s.seller_state, count(DISTINCT l.seller_id) AS sellers, count(DISTINCT l.order_id) AS orders,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM delivered_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id GROUP BY s.seller_state
