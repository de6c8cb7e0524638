, bought AS (SELECT DISTINCT c.customer_unique_id AS person, o.order_id, o.order_month, o.total_value
    FROM delivered_orders o JOIN raw_customers c ON c.customer_id = o.customer_id WHERE o.order_month IS NOT NULL),
firsts AS (SELECT person, min(order_month) AS cohort_month FROM bought GROUP BY person)
SELECT cohort_month, months_since, any_value(cohort_size) AS cohort_size, count(DISTINCT person) AS active,
    round(100.0 * count(DISTINCT person) / any_value(cohort_size), 1) AS retention_pct, CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM (SELECT *, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_month || '-01' AS DATE)) AS INTEGER) AS months_since
    FROM bought JOIN firsts USING (person) JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month) USING (cohort_month))
GROUP BY cohort_month, months_since
