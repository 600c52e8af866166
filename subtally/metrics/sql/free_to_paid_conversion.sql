SELECT
    cohort_month,
    acquisition_channel,
    count(*) AS free_customers,
    count(wait) AS converted,
    count(*) FILTER (wait <= 90) AS converted_90d,
    converted / free_customers AS conversion_rate,
    median(wait) AS median_days
FROM customer_cohorts c,
LATERAL (
    SELECT min(greatest(start_date - signup_date, 0)) AS wait
    FROM subscription_periods p
    WHERE p.customer_id = c.customer_id AND mrr > 0 AND start_date IS NOT NULL
)
WHERE signup_date IS NOT NULL AND initial_mrr = 0
GROUP BY 1, 2
