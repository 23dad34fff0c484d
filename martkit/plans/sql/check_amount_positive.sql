-- Orders with a negative amount.
SELECT order_id, amount FROM raw_orders WHERE amount < 0
