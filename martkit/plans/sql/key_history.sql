-- Versions of customer 1 numbered in time order.
SELECT *, CAST(row_number() OVER (ORDER BY valid_from) AS INTEGER) AS version_no
FROM customer_history WHERE customer_id = 1
