-- Orders whose customer matches no customer row.
SELECT order_id, customer_id, amount, status, order_date FROM raw_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
