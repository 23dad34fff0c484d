-- Rows of the latest load of each batch.
SELECT batch_id, batch_date, loaded_at, customer_id, amount, status, order_date
FROM order_batches b
WHERE loaded_at = (SELECT max(loaded_at) FROM order_batches x WHERE x.batch_id = b.batch_id)
