-- Lower-cased e-mails held by more than one customer row.
SELECT lower(email) AS email, count(*) AS n_rows FROM raw_customers
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
