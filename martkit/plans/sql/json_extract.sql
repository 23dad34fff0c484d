-- Typed fields of each order event.
WITH p AS (
  SELECT payload_id, received_at, source,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM order_payloads),
f AS (
  SELECT payload_id, received_at, source, b,
         CASE WHEN json_type(b, '$.order_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(b, '$.order_id') AS BIGINT) END AS order_id,
         CASE WHEN json_type(b, '$.event_time') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(b, '$.event_time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(replace(json_extract_string(b, '$.event_time'), 'T', ' ') AS TIMESTAMP) END AS event_time,
         CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN json_extract_string(b, '$.status') END AS status,
         CASE WHEN json_type(b, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (json_type(b, '$.amount') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(b, '$.amount'), '-?\d+(\.\d+)?'))
              THEN TRY_CAST(json_extract_string(b, '$.amount') AS DECIMAL(18,2)) END AS amount,
         CASE WHEN json_type(b, '$.customer.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(b, '$.customer.id') AS BIGINT) END AS customer_id,
         CASE WHEN json_type(b, '$.customer.email') = 'VARCHAR' THEN json_extract_string(b, '$.customer.email') END AS customer_email,
         CASE WHEN json_type(b, '$.customer.city') = 'VARCHAR' THEN json_extract_string(b, '$.customer.city') END AS customer_city,
         CASE WHEN json_type(b, '$.history') = 'ARRAY' THEN CAST(json_array_length(b, '$.history') AS INTEGER) END AS n_history
  FROM p),
v AS (SELECT * FROM f WHERE b IS NOT NULL AND order_id IS NOT NULL AND event_time IS NOT NULL)
SELECT payload_id, order_id, event_time, status, amount, customer_id, customer_email, customer_city, n_history FROM f
