SELECT event_month, tier, count(DISTINCT customer_id) AS churned_customers, -sum(booked_mrr) AS churned_mrr
FROM booked_events
WHERE kind = 'churn'
GROUP BY ALL
