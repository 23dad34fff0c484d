-- Updates that set nothing, with the first reason.
WITH w AS (
  SELECT customer_id, field, arg_max(update_id, (updated_at, update_id)) AS winner_id,
         arg_max({'v': new_value}, (updated_at, update_id)).v AS v
  FROM customer_updates GROUP BY 1, 2)
SELECT u.update_id, u.customer_id, u.field,
       CASE WHEN u.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
              THEN 'unknown_customer'
            WHEN u.update_id <> w.winner_id THEN 'superseded'
            ELSE 'invalid_value' END AS reason
FROM customer_updates u JOIN w ON u.customer_id = w.customer_id AND u.field = w.field
WHERE u.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
   OR u.update_id <> w.winner_id
   OR (u.field = 'is_active' AND w.v IS NOT NULL AND lower(w.v) NOT IN ('true', 'false'))
