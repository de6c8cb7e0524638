SELECT a.state, a.year, a.quarter, a.revenue,
    CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue / b.revenue - 1) END AS growth_pct
FROM (SELECT state, CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
        CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM state_pairs WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT state, CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
        CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM state_pairs WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL) b
  ON b.state = a.state AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
