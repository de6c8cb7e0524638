SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(order_purchase_timestamp) AS present, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(order_purchase_timestamp, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_purchase_timestamp, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_purchase_timestamp, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, count(order_approved_at) AS present, count(*) FILTER (WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(order_approved_at, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_approved_at, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_approved_at, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(order_delivered_carrier_date) AS present, count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(order_delivered_carrier_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_delivered_carrier_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_delivered_carrier_date, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(order_delivered_customer_date) AS present, count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(order_delivered_customer_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_delivered_customer_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_delivered_customer_date, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(order_estimated_delivery_date) AS present, count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(order_estimated_delivery_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_estimated_delivery_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_estimated_delivery_date, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_orders
UNION ALL SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name, count(review_creation_date) AS present, count(*) FILTER (WHERE review_creation_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(review_creation_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(review_creation_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(review_creation_date, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_order_reviews
UNION ALL SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(review_answer_timestamp) AS present, count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(review_answer_timestamp, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(review_answer_timestamp, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(review_answer_timestamp, ' 	
') AS TIMESTAMP) END) IS NULL) AS unparseable FROM raw_order_reviews
