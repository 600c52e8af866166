SELECT
    g.plan_id,
    snapshot_date,
    count(subscription_id) AS active_subscriptions,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(mrr), 0) AS mrr
FROM (SELECT plan_id, snapshot_date FROM stg_plans JOIN snapshot_days ON true) g
LEFT JOIN subscription_periods p
    ON p.plan_id = g.plan_id AND start_date <= snapshot_date AND snapshot_date < valid_date
GROUP BY ALL
