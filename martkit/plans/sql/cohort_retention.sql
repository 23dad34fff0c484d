WITH dated AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, amount
    FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
