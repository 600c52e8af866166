WITH log AS (
    SELECT
        CAST(date_trunc('month', event_date) AS DATE) AS event_month,
        is_appended,
        change_type IS NOT NULL AS is_booked,
        if(is_booked, event_type, NULL) AS booked,
        coalesce((SELECT monthly_price FROM stg_plans WHERE plan_id = previous_plan_id), 0.00) AS price_left,
        coalesce((SELECT monthly_price FROM stg_plans WHERE plan_id = new_plan_id), 0.00) AS price_entered
    FROM (
        SELECT *, false AS is_appended FROM stg_subscription_events
        UNION ALL
        SELECT *, true FROM appended_events
    )
    LEFT JOIN merge_subscription_exports USING (subscription_id)
), months AS (
    SELECT
        event_month,
        sum(if(booked = 'created', price_entered, 0)) AS new_mrr,
        sum(if(booked = 'upgraded', price_entered - price_left, 0)) AS expansion_mrr,
        sum(if(booked = 'reactivated', price_entered, 0)) AS reactivation_mrr,
        sum(if(booked = 'downgraded', abs(price_entered - price_left), 0)) AS contraction_mrr,
        sum(if(booked = 'canceled', price_left, 0)) AS churned_mrr,
        new_mrr + expansion_mrr + reactivation_mrr - churned_mrr
            + sum(if(booked = 'downgraded', price_entered - price_left, 0)) AS net_mrr_change,
        count(*) FILTER (is_appended) AS appended
    FROM log
    GROUP BY event_month
    HAVING bool_or(is_booked)
)
SELECT
    months.* EXCLUDE (appended),
    sum(months.net_mrr_change) OVER (ORDER BY months.event_month NULLS LAST) AS ending_mrr,
    appended AS appended_events,
    months.net_mrr_change - coalesce(earlier.net_mrr_change, 0) AS net_restatement
FROM months
LEFT JOIN mrr_by_month earlier ON earlier.event_month IS NOT DISTINCT FROM months.event_month
