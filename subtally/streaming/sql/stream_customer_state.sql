SELECT
    customer_id,
    event_type <> 'canceled' AS is_active,
    if(is_active, new_plan_id, NULL) AS plan_id,
    if(is_active, new_mrr, 0.00) AS mrr,
    min(event_date) OVER (PARTITION BY customer_id) AS first_event_date,
    event_id AS last_event_id,
    event_type AS last_event_type,
    event_date AS last_event_date
FROM customer_event_timeline
QUALIFY seq_no = max(seq_no) OVER (PARTITION BY customer_id)
