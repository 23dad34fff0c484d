-- Stored history after applying the earliest extract at its midnight.  A key
-- stored with several open versions keeps only the latest-starting one open;
-- the others end where the next open one starts.
WITH e AS (
  SELECT DISTINCT customer_id, name, email, city, is_active, signup_date,
         CAST(extract_date AS TIMESTAMP) AS ts
  FROM customer_extracts WHERE extract_date = (SELECT min(extract_date) FROM customer_extracts)),
h AS (
  SELECT customer_id, name, email, city, is_active, signup_date, valid_from,
         CASE WHEN valid_to IS NULL
              THEN lead(valid_from) OVER (PARTITION BY customer_id, valid_to IS NULL ORDER BY valid_from)
              ELSE valid_to END AS valid_to
  FROM customer_history),
chg AS (
  SELECT e.* FROM e LEFT JOIN h ON h.customer_id = e.customer_id AND h.valid_to IS NULL
  WHERE h.customer_id IS NULL OR e.city IS DISTINCT FROM h.city
     OR e.email IS DISTINCT FROM h.email OR e.is_active IS DISTINCT FROM h.is_active)
SELECT h.customer_id, h.name, h.email, h.city, h.is_active, h.signup_date, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND c.customer_id IS NOT NULL THEN c.ts ELSE h.valid_to END AS valid_to
FROM h LEFT JOIN chg c ON h.customer_id = c.customer_id AND h.valid_to IS NULL
UNION ALL
SELECT customer_id, name, email, city, is_active, signup_date, ts, NULL FROM chg
