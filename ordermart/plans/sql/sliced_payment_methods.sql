SELECT payment_type, count(*) AS orders, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_paid,
    avg(payment_installments) AS avg_installments
FROM sliced_facts WHERE order_status = 'delivered' GROUP BY payment_type
