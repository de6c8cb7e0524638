SELECT order_dow, order_hour, count(*) AS orders FROM sliced_facts
WHERE order_dow IS NOT NULL AND order_hour IS NOT NULL GROUP BY order_dow, order_hour
