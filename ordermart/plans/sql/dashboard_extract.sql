SELECT state, half, grouping(state) = 1 AS all_states, grouping(half) = 1 AS all_halves, count(*) AS orders,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(delivery_days) AS BIGINT) AS delivery_days_sum,
    count(delivery_days) AS delivery_days_count, count(*) FILTER (WHERE delivered_late) AS late_orders
FROM (SELECT *, CASE WHEN order_month IS NOT NULL THEN substr(order_month, 1, 4) || CASE WHEN CAST(substr(order_month, 6, 2) AS INTEGER) <= 6 THEN '-H1' ELSE '-H2' END END AS half
      FROM state_pairs) GROUP BY CUBE (state, half)
