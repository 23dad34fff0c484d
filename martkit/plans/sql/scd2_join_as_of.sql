-- Each order with the customer version in force at its order date; a version
-- ends at its stored end or where the next version of its key starts.
WITH eh AS (
  SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)) AS eff_to
  FROM customer_history)
SELECT o.order_id, o.customer_id, o.order_date, o.amount, h.city AS city_at_order,
       h.is_active AS is_active_at_order, h.valid_from AS version_valid_from
FROM raw_orders o LEFT JOIN eh h
  ON o.customer_id = h.customer_id AND h.valid_from <= CAST(o.order_date AS TIMESTAMP)
 AND (h.eff_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < h.eff_to)
