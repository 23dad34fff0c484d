-- Batches with more than one load; identical when all loads hold the same bag of rows.
WITH loads AS (
  SELECT batch_id, loaded_at, count(*) AS n FROM order_batches GROUP BY 1, 2),
b AS (
  SELECT batch_id, count(*) AS loads, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at, arg_max(n, loaded_at) AS rows_last_load
  FROM loads GROUP BY 1),
per_row AS (
  SELECT batch_id, batch_date, customer_id, amount, status, order_date, loaded_at, count(*) AS n
  FROM order_batches GROUP BY ALL),
agree AS (
  SELECT batch_id, count(*) AS in_loads, min(n) AS lo, max(n) AS hi
  FROM per_row GROUP BY batch_id, batch_date, customer_id, amount, status, order_date),
same AS (
  SELECT a.batch_id, bool_and(a.in_loads = b.loads AND a.lo = a.hi) AS identical
  FROM agree a JOIN b USING (batch_id) GROUP BY 1),
d AS (SELECT batch_id, min(batch_date) AS batch_date FROM order_batches GROUP BY 1)
SELECT b.batch_id, d.batch_date, b.loads, b.first_loaded_at, b.last_loaded_at, b.rows_last_load, s.identical
FROM b JOIN same s USING (batch_id) JOIN d USING (batch_id) WHERE b.loads > 1
