-- Keys added, removed or changed between consecutive extract dates.
WITH ex AS (
  SELECT DISTINCT extract_date, customer_id, name, email, city, is_active, signup_date
  FROM customer_extracts),
d AS (
  SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev
  FROM (SELECT DISTINCT extract_date FROM ex)),
cur AS (SELECT ex.* FROM ex JOIN d USING (extract_date) WHERE d.prev IS NOT NULL),
prv AS (
  SELECT d.extract_date, ex.customer_id, ex.name, ex.email, ex.city, ex.is_active, ex.signup_date
  FROM ex JOIN d ON ex.extract_date = d.prev),
j AS (
  SELECT coalesce(c.extract_date, p.extract_date) AS extract_date,
         coalesce(c.customer_id, p.customer_id) AS customer_id,
         p.customer_id IS NULL AS added, c.customer_id IS NULL AS removed,
         list_filter([CASE WHEN c.name IS DISTINCT FROM p.name THEN 'name' END,
                      CASE WHEN c.email IS DISTINCT FROM p.email THEN 'email' END,
                      CASE WHEN c.city IS DISTINCT FROM p.city THEN 'city' END,
                      CASE WHEN c.is_active IS DISTINCT FROM p.is_active THEN 'is_active' END,
                      CASE WHEN c.signup_date IS DISTINCT FROM p.signup_date THEN 'signup_date' END],
                     lambda x: x IS NOT NULL) AS cols
  FROM cur c FULL OUTER JOIN prv p
    ON c.extract_date = p.extract_date AND c.customer_id = p.customer_id)
SELECT extract_date, customer_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM j WHERE added OR removed OR len(cols) > 0
