-- Amount read as cents, in currency units rounded half away from zero.
SELECT order_id, amount,
       CAST(sign(amount) * ((abs(CAST(amount * 100 AS HUGEINT)) + 50) // 100) AS DECIMAL(20,0)) * 0.01 AS amount_units
FROM raw_orders
