SELECT 'stg_orders' AS model, 'amount_not_negative' AS "check", 'amount' AS column_name,
       count(*) AS failures, count(*) = 0 AS passed
FROM raw_orders WHERE amount < 0
