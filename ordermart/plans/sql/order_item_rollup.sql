SELECT order_id, total_items, CAST(revenue_d AS DOUBLE) AS revenue, CAST(freight_d AS DOUBLE) AS freight, CAST(revenue_d + freight_d AS DOUBLE) AS total_value FROM order_item_rollup
