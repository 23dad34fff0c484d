-- Versions in force at 2024-06-30 00:00:00; a version ends at its stored end
-- or where the next version of its key starts, whichever is earlier.
WITH eh AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)) AS eff_to
  FROM customer_history)
SELECT customer_id, name, email, city, is_active, signup_date, valid_from, valid_to FROM eh
WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00'
  AND (eff_to IS NULL OR TIMESTAMP '2024-06-30 00:00:00' < eff_to)
