-- Keys of the earliest extract that are new or changed against their open stored
-- version (the latest-starting one when a key has several).
WITH e AS (
  SELECT DISTINCT customer_id, city, email, is_active FROM customer_extracts
  WHERE extract_date = (SELECT min(extract_date) FROM customer_extracts)),
o AS (
  SELECT * FROM customer_history h
  WHERE valid_to IS NULL AND valid_from = (SELECT max(valid_from) FROM customer_history x
                                           WHERE x.customer_id = h.customer_id AND x.valid_to IS NULL))
SELECT e.customer_id, CASE WHEN o.customer_id IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       e.city, e.email, e.is_active
FROM e LEFT JOIN o ON e.customer_id = o.customer_id
WHERE o.customer_id IS NULL OR e.city IS DISTINCT FROM o.city
   OR e.email IS DISTINCT FROM o.email OR e.is_active IS DISTINCT FROM o.is_active
