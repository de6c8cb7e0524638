SELECT delivery_days, count(*) AS orders, count(review_score) AS reviewed_orders, avg(review_score) AS avg_review_score
FROM delivered_orders WHERE delivery_days IS NOT NULL GROUP BY delivery_days
