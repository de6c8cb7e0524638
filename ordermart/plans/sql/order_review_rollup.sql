SELECT * FROM order_review_rollup
