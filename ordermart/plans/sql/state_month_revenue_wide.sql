PIVOT (
    SELECT state, order_month, CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM state_pairs WHERE order_month IS NOT NULL GROUP BY state, order_month
) ON order_month USING first(revenue) GROUP BY state
