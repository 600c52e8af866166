SELECT DISTINCT
    *,
    CASE
        WHEN (subscription_id IN (SELECT subscription_id FROM stg_subscriptions)) IS NOT TRUE THEN 'orphan'
        WHEN event_date IS NULL THEN 'undated'
        WHEN event_type IN ('created', 'reactivated', 'upgraded', 'downgraded', 'canceled') THEN 'accepted'
        ELSE 'other_type'
    END AS route
FROM stg_subscription_events
