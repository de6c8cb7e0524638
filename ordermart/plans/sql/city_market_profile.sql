, typed AS (SELECT customer_state AS state, customer_city AS typed, customer_id, NULL AS seller_id FROM raw_customers
    UNION ALL SELECT seller_state, seller_city, NULL, seller_id FROM raw_sellers
    UNION ALL SELECT geolocation_state, geolocation_city, NULL, NULL FROM raw_geolocation),
named AS (SELECT *, strip_accents(name) AS plain FROM (SELECT *, trim(regexp_replace(lower(split_part(typed, '/', 1)), '[\s\pZ]+', ' ', 'g')) AS name FROM typed) WHERE name <> ''),
cities AS (SELECT state, plain, arg_min(name, (-n, name)) AS name FROM (SELECT state, plain, name, count(*) AS n FROM named GROUP BY ALL) GROUP BY state, plain),
bought AS (SELECT state, plain, count(*) AS orders, CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value
    FROM (SELECT DISTINCT n.state, n.plain, o.order_id, o.total_value FROM named n JOIN delivered_orders o ON o.customer_id = n.customer_id) GROUP BY state, plain)
SELECT state, array_to_string(list_transform(regexp_extract_all(any_value(c.name), '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS city,
    count(DISTINCT typed) AS spellings, count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers, coalesce(any_value(orders), 0) AS orders, any_value(total_value) AS total_value
FROM named n JOIN cities c USING (state, plain) LEFT JOIN bought USING (state, plain) GROUP BY state, plain
