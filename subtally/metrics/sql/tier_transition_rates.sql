SELECT
    event_month,
    tier,
    open_periods,
    count(*) FILTER (event_type = 'canceled') AS cancellations,
    count(*) FILTER (event_type = 'upgraded') AS upgrades,
    count(*) FILTER (event_type = 'downgraded') AS downgrades,
    cancellations / open_periods AS churn_rate,
    upgrades / open_periods AS upgrade_rate,
    downgrades / open_periods AS downgrade_rate
FROM (
    SELECT last_day(snapshot_month) + 1 AS event_month, coalesce(tier, 'unknown') AS tier, count(*) AS open_periods
    FROM month_end_periods
    WHERE subscription_id IS NOT NULL AND snapshot_month < DATE '2024-12-01'
    GROUP BY 1, 2
)
LEFT JOIN (SELECT * FROM booked_events WHERE previous_plan_id IN (SELECT plan_id FROM stg_plans))
    USING (event_month, tier)
GROUP BY 1, 2, 3
