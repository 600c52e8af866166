-- The events of known subscriptions, with their customer and the tier of the plan left.
SELECT
    e.*,
    s.customer_id,
    coalesce((SELECT tier FROM stg_plans p WHERE p.plan_id = e.previous_plan_id), 'unknown') AS tier
FROM priced_events e
JOIN stg_subscriptions s USING (subscription_id)
