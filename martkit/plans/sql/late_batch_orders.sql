-- Lateness of the latest load of each batch, per batch date.
WITH latest AS (
  SELECT * FROM order_batches b
  WHERE loaded_at = (SELECT max(loaded_at) FROM order_batches x WHERE x.batch_id = b.batch_id))
SELECT batch_date, count(*) AS batch_rows,
       count(*) FILTER (WHERE order_date < batch_date) AS late_rows,
       CAST(max(CASE WHEN order_date < batch_date THEN batch_date - order_date END) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows
FROM latest GROUP BY batch_date
