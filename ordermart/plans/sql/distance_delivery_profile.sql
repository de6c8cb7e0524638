SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS from_km, count(*) AS lines, sum(CAST(freight_value AS DECIMAL(18,2))) / count(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days, round(100.0 * count(*) FILTER (WHERE delivered_late) / nullif(count(delivery_days), 0), 1) AS late_pct
FROM (SELECT l.freight_value, f.delivery_days, f.delivered_late,
        6371 * 2 * asin(sqrt(least(1.0, sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2))) AS km
    FROM delivered_lines l JOIN fact_orders f ON f.order_id = l.order_id
    JOIN dim_customers c ON c.customer_id = l.customer_id JOIN dim_sellers s ON s.seller_id = l.seller_id
    JOIN dim_geography a ON a.zip_code_prefix = s.seller_zip_code_prefix JOIN dim_geography b ON b.zip_code_prefix = c.customer_zip_code_prefix)
WHERE km IS NOT NULL GROUP BY 1
