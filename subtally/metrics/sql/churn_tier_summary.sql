SELECT
    tier,
    count(*) AS cancellations,
    count(DISTINCT customer_id) AS churned_customers,
    sum(churned_mrr) AS churned_mrr,
    sum(churned_mrr) / (SELECT nullif(sum(churned_mrr), 0) FROM churn_events) AS mrr_share
FROM churn_events
GROUP BY tier
