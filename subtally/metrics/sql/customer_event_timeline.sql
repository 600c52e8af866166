SELECT
    customer_id, row_number() OVER history AS seq_no, event_id, subscription_id, event_type, event_date,
    previous_plan_id, new_plan_id, previous_mrr, new_mrr,
    CAST(event_date - lag(event_date) OVER history AS INTEGER) AS days_since_previous,
    sum(booked_mrr) OVER history AS customer_mrr
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM booked_events)
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND movement_type <> 'other'
WINDOW history AS (
    PARTITION BY customer_id
    ORDER BY event_date, length(event_id), event_id, event_type, subscription_id,
        previous_plan_id NULLS LAST, new_plan_id NULLS LAST
)
