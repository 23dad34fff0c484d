WITH instants AS (
  SELECT customer_id, valid_from AS instant FROM legacy_history
  UNION SELECT customer_id, valid_to FROM legacy_history WHERE valid_to IS NOT NULL
),
segments AS (SELECT *, lead(instant) OVER (PARTITION BY customer_id ORDER BY instant) AS until FROM instants),
in_force AS (
  SELECT s.customer_id, s.instant, s.until, max(h.valid_from) AS version
  FROM segments s JOIN legacy_history h ON h.customer_id = s.customer_id AND h.valid_from <= s.instant
    AND (h.valid_to IS NULL OR s.instant < h.valid_to)
  GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(version) OVER w = version AND lag(until) OVER w = instant THEN 0 ELSE 1 END AS begins
  FROM in_force WINDOW w AS (PARTITION BY customer_id ORDER BY instant)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY instant) AS stretch FROM marked)
SELECT h.customer_id, h.name, h.email, h.city, h.is_active, h.signup_date, n.valid_from, n.valid_to
FROM (SELECT customer_id, version, min(instant) AS valid_from,
             nullif(arg_max(coalesce(until, 'infinity'), instant), 'infinity') AS valid_to
      FROM numbered GROUP BY customer_id, version, stretch) n
JOIN legacy_history h ON h.customer_id = n.customer_id AND h.valid_from = n.version
