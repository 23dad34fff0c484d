-- The order source plus every batch row with a NULL order id.
SELECT order_id, customer_id, amount, status, order_date FROM raw_orders
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, amount, status, order_date FROM order_batches
