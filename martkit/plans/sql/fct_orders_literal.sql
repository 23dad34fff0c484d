-- The order fact compared with lower-case unaccented labels, which standardized
-- statuses never equal.
WITH o AS (
  SELECT customer_id, amount,
         CASE lower(status) WHEN 'concluido' THEN 'Concluído' WHEN 'pendente' THEN 'Pendente'
              WHEN 'cancelado' THEN 'Cancelado' ELSE 'Desconhecido' END AS status
  FROM raw_orders),
c AS (SELECT customer_id, upper(name) AS name, city FROM raw_customers),
d AS (SELECT o.customer_id, c.name AS customer_name, c.city, o.status, o.amount
      FROM o LEFT JOIN c ON o.customer_id = c.customer_id)
SELECT customer_id, customer_name, city,
       CAST(sum(CASE WHEN status = 'concluido' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS amount_completed,
       CAST(sum(CASE WHEN status = 'pendente' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS amount_pending,
       CAST(sum(CASE WHEN status = 'cancelado' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS amount_cancelled
FROM d GROUP BY customer_id, customer_name, city
