SELECT
    event_id, customer_id, event_date, previous_plan_id AS plan_id, tier, previous_mrr AS churned_mrr,
    CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
FROM booked_events
LEFT JOIN stg_customers USING (customer_id)
WHERE movement_type = 'churn'
