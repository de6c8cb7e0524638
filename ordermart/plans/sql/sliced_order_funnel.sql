SELECT order_status, count(*) AS orders, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM sliced_facts GROUP BY order_status
