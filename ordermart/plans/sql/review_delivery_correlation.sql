SELECT state, count(*) AS pairs,
    CASE WHEN count(*) >= 2 AND var_pop(delivery_days) > 0 AND var_pop(review_score) > 0 THEN corr(delivery_days, review_score) END AS correlation
FROM state_pairs WHERE delivery_days IS NOT NULL AND review_score IS NOT NULL GROUP BY ROLLUP (state)
