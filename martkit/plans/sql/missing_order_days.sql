-- Days between the first and last order date without orders.
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM raw_orders),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM b WHERE lo IS NOT NULL)
SELECT order_date FROM cal WHERE order_date NOT IN (
  SELECT order_date FROM raw_orders WHERE order_date IS NOT NULL)
