-- Distinct order rows.
SELECT DISTINCT order_id, customer_id, amount, status, order_date FROM raw_orders
