-- One open version per distinct row of the earliest extract.
SELECT DISTINCT customer_id, name, email, city, is_active, signup_date,
       CAST(extract_date AS TIMESTAMP) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM customer_extracts
WHERE extract_date = (SELECT min(extract_date) FROM customer_extracts)
