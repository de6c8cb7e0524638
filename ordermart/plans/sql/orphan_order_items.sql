SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
