-- Orders joined to staged customers, with age in days at 2025-01-01.
WITH o AS (
  SELECT order_id, customer_id, amount, order_date,
         CASE lower(status) WHEN 'concluido' THEN 'Concluído' WHEN 'pendente' THEN 'Pendente'
              WHEN 'cancelado' THEN 'Cancelado' ELSE 'Desconhecido' END AS status
  FROM raw_orders),
c AS (SELECT customer_id, upper(name) AS name, city FROM raw_customers)
SELECT o.order_id, o.customer_id, c.name AS customer_name, c.city, o.status, o.amount, o.order_date,
       CAST(DATE '2025-01-01' - o.order_date AS INTEGER) AS days_since_order
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
