SELECT now.view_name, now.group_key, now.lat, now.lng, now.orders, coalesce(old.orders, 0) AS orders_before, now.value, now.avg_delivery_days
FROM (WITH raw_orders AS (SELECT DISTINCT ON (order_id) * EXCLUDE (src_line)
        FROM (SELECT *, -1 AS src_line FROM main.raw_orders UNION ALL BY NAME SELECT * FROM raw_order_updates) ORDER BY order_id, src_line DESC),
    {star_schema}, {view_rows} SELECT * FROM view_rows) now
LEFT JOIN (WITH {star_schema}, {view_rows} SELECT * FROM view_rows) old
ON old.view_name = now.view_name AND old.group_key IS NOT DISTINCT FROM now.group_key AND old.lat IS NOT DISTINCT FROM now.lat AND old.lng IS NOT DISTINCT FROM now.lng
