-- Streamed history equals the replayed history: in one pass: per key, the stored open version followed by
-- every extract row in date order; a row starts a version when its tracked
-- columns differ (NULL-safely) from the previous row, and each version ends
-- where the next one starts.
WITH base AS (
  SELECT customer_id, name, email, city, is_active, signup_date, valid_from, valid_to
  FROM customer_history),
ex AS (
  SELECT DISTINCT extract_date, customer_id, name, email, city, is_active, signup_date
  FROM customer_extracts),
seq AS (
  SELECT customer_id, name, email, city, is_active, signup_date, valid_from AS ts, 0 AS from_extract
  FROM base WHERE valid_to IS NULL
  UNION ALL
  SELECT customer_id, name, email, city, is_active, signup_date, CAST(extract_date AS TIMESTAMP), 1
  FROM ex),
marked AS (
  SELECT *, lag(city) OVER w AS p_city, lag(email) OVER w AS p_email,
         lag(is_active) OVER w AS p_active, lag(ts) OVER w AS p_ts
  FROM seq WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
starts AS (
  SELECT * FROM marked
  WHERE from_extract = 0 OR p_ts IS NULL OR city IS DISTINCT FROM p_city
     OR email IS DISTINCT FROM p_email OR is_active IS DISTINCT FROM p_active),
replayed AS (
  SELECT customer_id, name, email, city, is_active, signup_date, valid_from, valid_to
  FROM base WHERE valid_to IS NOT NULL
  UNION ALL
  SELECT customer_id, name, email, city, is_active, signup_date, ts AS valid_from,
         lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to
  FROM starts)
SELECT * FROM replayed
