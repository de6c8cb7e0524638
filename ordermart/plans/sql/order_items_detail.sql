SELECT * FROM order_items_detail
