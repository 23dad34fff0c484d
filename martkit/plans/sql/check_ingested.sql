-- One row with 0 when no order is dated 2024-09-08.
SELECT count(*) AS total FROM raw_orders WHERE order_date = DATE '2024-09-08' HAVING count(*) = 0
