-- Active customers, buyers, orders and amount per city of the customer dimension.
WITH m AS (
  SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM raw_orders GROUP BY customer_id),
a AS (
  SELECT *, CASE WHEN n = 0 THEN NULL ELSE
         CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(30,0)) * 0.000001 END AS avg6
  FROM m),
d AS (
SELECT c.customer_id, upper(c.name) AS name, lower(c.email) AS email, c.city, c.signup_date,
       coalesce(a.order_count, 0) AS order_count,
       CAST(coalesce(a.total_amount, 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(a.avg6, 0) AS DECIMAL(22,6)) AS avg_amount,
       a.first_order_date, a.last_order_date
FROM raw_customers c LEFT JOIN a ON c.customer_id = a.customer_id
WHERE c.is_active)
SELECT city, count(*) AS active_customers, count(*) FILTER (WHERE order_count > 0) AS buying_customers,
       CAST(sum(order_count) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(CASE WHEN sum(order_count) > 0
                 THEN round(CAST(sum(total_amount) AS DECIMAL(38,2)) / sum(order_count), 2) END AS DECIMAL(38,2)) AS avg_order_amount
FROM d GROUP BY city
