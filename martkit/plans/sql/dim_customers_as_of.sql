-- Active customers as of 2024-06-30 with metrics over orders up to that day.
WITH eh AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)) AS eff_to
  FROM customer_history),
v AS (
  SELECT * FROM eh
  WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00'
    AND (eff_to IS NULL OR TIMESTAMP '2024-06-30 00:00:00' < eff_to) AND is_active),
m AS (
  SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM raw_orders WHERE order_date <= DATE '2024-06-30' GROUP BY customer_id),
a AS (
  SELECT *, CASE WHEN n = 0 THEN NULL ELSE
         CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(30,0)) * 0.000001 END AS avg6
  FROM m)
SELECT v.customer_id, upper(v.name) AS name, lower(v.email) AS email, v.city,
       coalesce(a.order_count, 0) AS order_count,
       CAST(coalesce(a.total_amount, 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(a.avg6, 0) AS DECIMAL(22,6)) AS avg_amount,
       a.first_order_date, a.last_order_date
FROM v LEFT JOIN a ON v.customer_id = a.customer_id
