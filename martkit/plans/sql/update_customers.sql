-- Customers after the winning update of each (customer, field); invalid
-- is_active text leaves the column as it was.
WITH w AS (
  SELECT customer_id, field, arg_max({'v': new_value}, (updated_at, update_id)).v AS v
  FROM customer_updates GROUP BY 1, 2),
ok AS (
  SELECT * FROM w WHERE field <> 'is_active' OR v IS NULL OR lower(v) IN ('true', 'false')),
p AS (
  SELECT customer_id,
         bool_or(field = 'name') AS has_name, max(v) FILTER (WHERE field = 'name') AS v_name,
         bool_or(field = 'email') AS has_email, max(v) FILTER (WHERE field = 'email') AS v_email,
         bool_or(field = 'city') AS has_city, max(v) FILTER (WHERE field = 'city') AS v_city,
         bool_or(field = 'is_active') AS has_active, max(v) FILTER (WHERE field = 'is_active') AS v_active
  FROM ok GROUP BY 1)
SELECT c.customer_id,
       CASE WHEN p.has_name THEN p.v_name ELSE c.name END AS name,
       CASE WHEN p.has_email THEN p.v_email ELSE c.email END AS email,
       CASE WHEN p.has_city THEN p.v_city ELSE c.city END AS city,
       CASE WHEN p.has_active THEN lower(p.v_active) = 'true' ELSE c.is_active END AS is_active,
       c.signup_date
FROM raw_customers c LEFT JOIN p ON c.customer_id = p.customer_id
