-- Per day of the replayed snapshot: versions opened, first versions of a
-- customer, versions closed.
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
  FROM starts),
firsts AS (SELECT customer_id, min(valid_from) AS f FROM replayed GROUP BY 1),
ev AS (
  SELECT CAST(r.valid_from AS DATE) AS run_date, 1 AS opened,
         CASE WHEN r.valid_from = fs.f THEN 1 ELSE 0 END AS new_keys, 0 AS closed
  FROM replayed r JOIN firsts fs ON r.customer_id = fs.customer_id
  UNION ALL
  SELECT CAST(valid_to AS DATE), 0, 0, 1 FROM replayed WHERE valid_to IS NOT NULL)
SELECT run_date, CAST(sum(opened) AS BIGINT) AS versions_opened, CAST(sum(new_keys) AS BIGINT) AS new_customers,
       CAST(sum(closed) AS BIGINT) AS versions_closed
FROM ev GROUP BY 1
