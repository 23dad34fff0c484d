WITH customers AS (SELECT DISTINCT * FROM raw_customers),
orders AS (SELECT DISTINCT * FROM raw_orders),
clean_customers AS (
  SELECT * FROM customers
  WHERE name IS NOT NULL AND is_active IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
    AND lower(email) IN (SELECT lower(email) FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
),
clean_orders AS (
  SELECT o.*, c.name, c.city FROM orders o JOIN clean_customers c USING (customer_id)
  WHERE amount >= 0
    AND order_id IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
)
SELECT customer_id, upper(name) AS customer_name, city,
  CAST(coalesce(sum(amount) FILTER (lower(status) = 'concluido'), 0) AS DECIMAL(28, 2)) AS amount_completed,
  CAST(coalesce(sum(amount) FILTER (lower(status) = 'pendente'), 0) AS DECIMAL(28, 2)) AS amount_pending,
  CAST(coalesce(sum(amount) FILTER (lower(status) = 'cancelado'), 0) AS DECIMAL(28, 2)) AS amount_cancelled
FROM clean_orders
GROUP BY customer_id, name, city
