SELECT * FROM order_payment_rollup
