-- Star schema over the raw exports, as DuckDB common table expressions.
typed_orders AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(trim(order_purchase_timestamp, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_purchase_timestamp, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_purchase_timestamp, ' 	
') AS TIMESTAMP) END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(trim(order_approved_at, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_approved_at, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_approved_at, ' 	
') AS TIMESTAMP) END AS order_approved_at,
        CASE WHEN regexp_full_match(trim(order_delivered_carrier_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_delivered_carrier_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_delivered_carrier_date, ' 	
') AS TIMESTAMP) END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(trim(order_delivered_customer_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_delivered_customer_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_delivered_customer_date, ' 	
') AS TIMESTAMP) END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(trim(order_estimated_delivery_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(order_estimated_delivery_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(order_estimated_delivery_date, ' 	
') AS TIMESTAMP) END AS order_estimated_delivery_date
    FROM raw_orders
),
typed_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
        CASE WHEN regexp_full_match(trim(review_creation_date, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(review_creation_date, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(review_creation_date, ' 	
') AS TIMESTAMP) END AS review_creation_date,
        CASE WHEN regexp_full_match(trim(review_answer_timestamp, ' 	
'), '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND substr(trim(review_answer_timestamp, ' 	
'), 1, 4) <> '0000' THEN try_cast(trim(review_answer_timestamp, ' 	
') AS TIMESTAMP) END AS review_answer_timestamp
    FROM raw_order_reviews
),
order_item_rollup AS (
    SELECT order_id, CAST(max(order_item_id) AS INTEGER) AS total_items,
        coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS revenue_d,
        coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS freight_d
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
order_payment_rollup AS (
    SELECT order_id, CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS payment_value,
        CAST(max(payment_installments) AS INTEGER) AS payment_installments,
        arg_min(payment_type, src_line) FILTER (WHERE payment_type IS NOT NULL) AS payment_type
    FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
order_review_rollup AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM raw_order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
),
fact_orders AS (
    SELECT o.*,
        i.total_items, CAST(i.revenue_d AS DOUBLE) AS revenue, CAST(i.freight_d AS DOUBLE) AS freight,
        CAST(i.revenue_d + i.freight_d AS DOUBLE) AS total_value,
        p.payment_value, p.payment_installments, p.payment_type,
        r.review_score,
        CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT) AS delivery_days,
        CAST(floor((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT) AS estimated_days,
        CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT)
          - CAST(floor((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT) AS delivery_delta,
        coalesce(CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT)
          - CAST(floor((epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT) > 0, false) AS delivered_late,
        CAST(o.order_purchase_timestamp AS DATE) AS order_date,
        strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
        dayname(o.order_purchase_timestamp) AS order_dow,
        CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS order_hour
    FROM typed_orders o
    LEFT JOIN order_item_rollup i ON i.order_id = o.order_id
    LEFT JOIN order_payment_rollup p ON p.order_id = o.order_id
    LEFT JOIN order_review_rollup r ON r.order_id = o.order_id
),
order_items_detail AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
        o.customer_id, o.order_purchase_timestamp, o.order_status,
        strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
        CAST(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS DOUBLE) AS item_value
    FROM raw_order_items i LEFT JOIN typed_orders o ON o.order_id = i.order_id
),
dim_products AS (
    SELECT p.product_id,
        CASE WHEN replace(coalesce(t.product_category_name_english, p.product_category_name, 'unknown'), '_', ' ') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(replace(coalesce(t.product_category_name_english, p.product_category_name, 'unknown'), '_', ' '), '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS category,
        p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM raw_products p LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
),
dim_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
        CASE WHEN customer_city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(customer_city, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS customer_city, customer_state
    FROM raw_customers
),
dim_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, CASE WHEN seller_city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(seller_city, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS seller_city, seller_state
    FROM raw_sellers
),
dim_geography AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
        CASE WHEN arg_min(geolocation_city, src_line) FILTER (WHERE geolocation_city IS NOT NULL) IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(arg_min(geolocation_city, src_line) FILTER (WHERE geolocation_city IS NOT NULL), '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS city,
        arg_min(geolocation_state, src_line) FILTER (WHERE geolocation_state IS NOT NULL) AS state
    FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY geolocation_zip_code_prefix
),
delivered_orders AS (
    SELECT * FROM fact_orders WHERE order_status = 'delivered'
),
delivered_lines AS (
    SELECT * FROM order_items_detail WHERE order_status = 'delivered'
),
state_pairs AS (
    SELECT f.*, c.customer_state AS state
    FROM delivered_orders f JOIN dim_customers c ON c.customer_id = f.customer_id
),
built AS (SELECT 'dim_products' AS table_name, count(*) AS rows FROM dim_products
UNION ALL SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'dim_sellers' AS table_name, count(*) AS rows FROM dim_sellers
UNION ALL SELECT 'dim_geography' AS table_name, count(*) AS rows FROM dim_geography
UNION ALL SELECT 'fact_orders' AS table_name, count(*) AS rows FROM fact_orders
UNION ALL SELECT 'order_items_detail' AS table_name, count(*) AS rows FROM order_items_detail),
sliced_facts AS (
    SELECT * FROM fact_orders f
    WHERE f.customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_state IN ('SA'))
      AND f.order_month BETWEEN '2020-07' AND '2020-12'
),
sliced_lines AS (
    SELECT * FROM order_items_detail l
    WHERE l.customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_state IN ('SA'))
      AND l.order_month BETWEEN '2020-07' AND '2020-12'
)
