SELECT state, count(*) AS orders, CAST(sum(CAST(freight AS DECIMAL(18,2))) AS DOUBLE) AS freight,
    CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
    CASE WHEN sum(CAST(total_value AS DECIMAL(18,2))) <> 0 THEN 100.0 * CAST(sum(CAST(freight AS DECIMAL(18,2))) AS DOUBLE) / CAST(sum(CAST(total_value AS DECIMAL(18,2))) AS DOUBLE) END AS freight_share_pct
FROM state_pairs GROUP BY state
