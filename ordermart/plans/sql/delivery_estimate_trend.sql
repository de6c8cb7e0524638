, ratios AS (SELECT order_month, CASE WHEN avg(delivery_days) <> 0 THEN avg(estimated_days) / avg(delivery_days) END AS buffer_ratio
    FROM delivered_orders WHERE delivery_days IS NOT NULL GROUP BY order_month)
SELECT order_month, buffer_ratio,
    buffer_ratio - (SELECT arg_min(buffer_ratio, order_month) FILTER (WHERE buffer_ratio IS NOT NULL) FROM ratios) AS change_since_first
FROM ratios
