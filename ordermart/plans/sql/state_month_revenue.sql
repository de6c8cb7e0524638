SELECT state, order_month, count(*) AS orders, CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM state_pairs GROUP BY state, order_month
