-- Versions breaking the interval rules, one row per problem.
WITH m AS (
  SELECT customer_id, valid_from, valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS nxt,
         max(CASE WHEN valid_to IS NULL THEN valid_from END) OVER (PARTITION BY customer_id) AS last_open
  FROM customer_history)
SELECT customer_id, valid_from, 'empty' AS problem FROM m WHERE valid_to <= valid_from
UNION ALL
SELECT customer_id, valid_from, 'second_open' FROM m WHERE valid_to IS NULL AND valid_from < last_open
UNION ALL
SELECT customer_id, valid_from, 'overlap' FROM m WHERE valid_to > nxt
UNION ALL
SELECT customer_id, valid_from, 'gap' FROM m WHERE valid_to < nxt
