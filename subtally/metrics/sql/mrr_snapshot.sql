SELECT
    snapshot_month,
    coalesce(sum(mrr), 0) AS mrr,
    count(subscription_id) AS active_subscriptions,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (mrr > 0) AS paying_customers
FROM month_end_periods
GROUP BY snapshot_month
