WITH billing_days AS (
    SELECT subscription_id, payment_date, count(*) = count(*) FILTER (status = 'failed') AS all_failed
    FROM stg_payments
    GROUP BY ALL
)
SELECT
    event_month,
    CASE all_failed WHEN true THEN 'involuntary' WHEN false THEN 'voluntary' ELSE 'never_billed' END AS churn_kind,
    count(*) AS cancellations,
    count(DISTINCT customer_id) AS churned_customers,
    sum(previous_mrr) AS churned_mrr
FROM mrr_movements m,
LATERAL (
    SELECT arg_max(all_failed, payment_date) AS all_failed
    FROM billing_days b
    WHERE b.subscription_id = m.subscription_id AND payment_date <= event_date
)
WHERE movement_type = 'churn' AND event_date IS NOT NULL
GROUP BY 1, 2
