-- The customer source as given.
SELECT customer_id, name, email, city, is_active, signup_date FROM raw_customers
