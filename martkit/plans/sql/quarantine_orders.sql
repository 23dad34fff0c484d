-- Order rows breaking at least one rule, with the rules in order.
WITH rep AS (
  SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
t AS (
  SELECT o.*, list_filter([
      CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN o.order_id IN (SELECT order_id FROM rep) THEN 'repeated_order_id' END,
      CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN o.customer_id IS NOT NULL AND o.customer_id NOT IN
           (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
      CASE WHEN o.amount IS NULL THEN 'null_amount' END,
      CASE WHEN o.amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_orders o)
SELECT order_id, customer_id, amount, status, order_date, reasons FROM t WHERE len(reasons) > 0
