SELECT 'v_monthly_revenue' AS view_name, (SELECT count(*) FROM (SELECT order_month, count(*) AS orders,
    CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(CAST(freight AS DECIMAL(18,2))) AS DOUBLE) AS freight,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(total_value), 0) AS avg_order_value,
    avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM fact_orders WHERE order_status = 'delivered' GROUP BY order_month)) AS rows
UNION ALL SELECT 'v_revenue_by_state' AS view_name, (SELECT count(*) FROM (SELECT c.customer_state AS state, count(*) AS orders,
    CAST(sum(CAST(f.total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value, avg(f.review_score) AS avg_review_score,
    avg(f.delivery_days) AS avg_delivery_days
FROM fact_orders f JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.order_status = 'delivered' GROUP BY c.customer_state)) AS rows
UNION ALL SELECT 'v_top_categories' AS view_name, (SELECT count(*) FROM (SELECT p.category, count(*) AS items_sold, CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(l.price), 0) AS avg_price
FROM order_items_detail l JOIN dim_products p ON p.product_id = l.product_id
WHERE l.order_status = 'delivered' GROUP BY p.category)) AS rows
UNION ALL SELECT 'v_seller_performance' AS view_name, (SELECT count(*) FROM (SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT l.order_id) AS orders,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(l.price), 0) AS avg_item_price
FROM order_items_detail l JOIN dim_sellers s ON s.seller_id = l.seller_id
WHERE l.order_status = 'delivered' GROUP BY s.seller_id, s.seller_city, s.seller_state)) AS rows
UNION ALL SELECT 'v_delivery_performance' AS view_name, (SELECT count(*) FROM (SELECT order_month, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
    avg(estimated_days) AS avg_estimated_days, avg(delivery_delta) AS avg_delta,
    count(*) FILTER (WHERE delivered_late) AS late_orders,
    round(100.0 * count(*) FILTER (WHERE delivered_late) / count(*), 1) AS late_pct
FROM fact_orders WHERE order_status = 'delivered' AND delivery_days IS NOT NULL GROUP BY order_month)) AS rows
UNION ALL SELECT 'v_payment_methods' AS view_name, (SELECT count(*) FROM (SELECT payment_type, count(*) AS orders, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_paid,
    avg(payment_installments) AS avg_installments
FROM fact_orders WHERE order_status = 'delivered' GROUP BY payment_type)) AS rows
UNION ALL SELECT 'v_order_funnel' AS view_name, (SELECT count(*) FROM (SELECT order_status, count(*) AS orders, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM fact_orders GROUP BY order_status)) AS rows
UNION ALL SELECT 'v_customer_geo' AS view_name, (SELECT count(*) FROM (SELECT c.customer_state AS state, g.lat, g.lng, count(*) AS orders,
    CAST(sum(CAST(f.total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM fact_orders f JOIN dim_customers c ON c.customer_id = f.customer_id
JOIN dim_geography g ON g.zip_code_prefix = c.customer_zip_code_prefix
WHERE f.order_status = 'delivered' GROUP BY c.customer_state, g.lat, g.lng)) AS rows
