-- The 22 data tests at the report instant: unique and accepted_values count
-- offending distinct values, the other checks count offending rows.
WITH sc AS (SELECT customer_id, upper(name) AS name, lower(email) AS email, city, signup_date, is_active
            FROM raw_customers),
so AS (
  SELECT order_id, customer_id, amount, order_date,
         CASE lower(status) WHEN 'concluido' THEN 'Concluído' WHEN 'pendente' THEN 'Pendente'
              WHEN 'cancelado' THEN 'Cancelado' ELSE 'Desconhecido' END AS status
  FROM raw_orders),
m AS (SELECT customer_id, count(*) AS order_count FROM so GROUP BY 1),
dim AS (SELECT sc.customer_id, sc.email, coalesce(m.order_count, 0) AS order_count
        FROM sc LEFT JOIN m ON sc.customer_id = m.customer_id WHERE sc.is_active),
d AS (SELECT so.customer_id, sc.name AS customer_name, sc.city, so.status, so.amount
      FROM so LEFT JOIN sc ON so.customer_id = sc.customer_id),
fct AS (
  SELECT customer_id, customer_name, city,
         sum(CASE WHEN status = 'Concluído' THEN amount ELSE 0 END) AS amount_completed,
         sum(CASE WHEN status = 'Pendente' THEN amount ELSE 0 END) AS amount_pending,
         sum(CASE WHEN status = 'Cancelado' THEN amount ELSE 0 END) AS amount_cancelled
  FROM d GROUP BY 1, 2, 3),
results(model, "check", column_name, failures) AS (
  SELECT 'stg_customers', 'unique', 'customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customers', 'not_null', 'customer_id', (SELECT count(*) FROM sc WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'unique', 'email',
         (SELECT count(*) FROM (SELECT email FROM sc WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customers', 'not_null', 'email', (SELECT count(*) FROM sc WHERE email IS NULL)
  UNION ALL SELECT 'stg_customers', 'not_null', 'is_active', (SELECT count(*) FROM sc WHERE is_active IS NULL)
  UNION ALL SELECT 'stg_orders', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM so WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'not_null', 'order_id', (SELECT count(*) FROM so WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'not_null', 'customer_id', (SELECT count(*) FROM so WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'relationships', 'customer_id',
         (SELECT count(*) FROM so WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'stg_orders', 'not_null', 'amount', (SELECT count(*) FROM so WHERE amount IS NULL)
  UNION ALL SELECT 'stg_orders', 'amount_not_negative', 'amount', (SELECT count(*) FROM so WHERE amount < 0)
  UNION ALL SELECT 'stg_orders', 'accepted_values', 'status',
         (SELECT count(DISTINCT status) FROM so
          WHERE status NOT IN ('Concluído', 'Pendente', 'Cancelado', 'Desconhecido'))
  UNION ALL SELECT 'dim_customers', 'unique', 'customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'not_null', 'customer_id', (SELECT count(*) FROM dim WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'unique', 'email',
         (SELECT count(*) FROM (SELECT email FROM dim WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'not_null', 'email', (SELECT count(*) FROM dim WHERE email IS NULL)
  UNION ALL SELECT 'dim_customers', 'not_null', 'order_count', (SELECT count(*) FROM dim WHERE order_count IS NULL)
  UNION ALL SELECT 'fct_orders', 'not_null', 'customer_id', (SELECT count(*) FROM fct WHERE customer_id IS NULL)
  UNION ALL SELECT 'fct_orders', 'not_null', 'customer_name', (SELECT count(*) FROM fct WHERE customer_name IS NULL)
  UNION ALL SELECT 'fct_orders', 'not_null', 'amount_completed', (SELECT count(*) FROM fct WHERE amount_completed IS NULL)
  UNION ALL SELECT 'fct_orders', 'not_null', 'amount_pending', (SELECT count(*) FROM fct WHERE amount_pending IS NULL)
  UNION ALL SELECT 'fct_orders', 'not_null', 'amount_cancelled', (SELECT count(*) FROM fct WHERE amount_cancelled IS NULL))
SELECT model, "check", column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
