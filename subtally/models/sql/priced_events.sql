-- Every event, orphans too, with what it would add to the MRR balance.
SELECT
    *,
    CAST(date_trunc('month', event_date) AS DATE) AS event_month,
    CAST(new_mrr - previous_mrr AS DECIMAL(11, 2)) AS mrr_change,
    coalesce(kind, 'other') AS movement_type,
    coalesce(adds_new * new_mrr - drops_previous * previous_mrr, 0) AS booked_mrr
FROM (
    SELECT
        *,
        coalesce((SELECT monthly_price FROM stg_plans WHERE plan_id = previous_plan_id), 0.00) AS previous_mrr,
        coalesce((SELECT monthly_price FROM stg_plans WHERE plan_id = new_plan_id), 0.00) AS new_mrr
    FROM loaded_events
)
LEFT JOIN (
    VALUES
        ('created', 'new', 1, 0),
        ('reactivated', 'reactivation', 1, 0),
        ('upgraded', 'expansion', 1, 1),
        ('downgraded', 'contraction', 1, 1),
        ('canceled', 'churn', 0, 1)
) AS rules (event_type, kind, adds_new, drops_previous) USING (event_type)
