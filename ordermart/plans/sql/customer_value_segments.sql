, persons AS (SELECT person, max(order_date) AS last_order_date, count(*) AS orders, coalesce(sum(CAST(total_value AS DECIMAL(18,2))), 0) AS total
    FROM (SELECT DISTINCT c.customer_unique_id AS person, o.order_id, o.order_date, o.total_value
        FROM delivered_orders o JOIN raw_customers c ON c.customer_id = o.customer_id WHERE o.order_date IS NOT NULL) GROUP BY person)
SELECT person AS customer_unique_id, last_order_date, orders, CAST(total AS DOUBLE) AS total_value,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM persons
