SELECT
    e.customer_id, e.seq_no, e.event_id, e.event_type, e.event_date, b.event_type AS preceding_type,
    CASE
        WHEN e.seq_no = 1 AND e.event_type <> 'created' THEN 'missing_start'
        WHEN e.seq_no > 1 AND e.event_type = 'created' THEN 'repeated_start'
        WHEN e.event_type = 'reactivated' AND b.event_type <> 'canceled' THEN 'already_active'
        WHEN e.event_type IN ('created', 'reactivated') THEN NULL
        WHEN b.event_type = 'canceled' THEN 'not_active'
        WHEN e.previous_plan_id IS DISTINCT FROM b.new_plan_id THEN 'plan_mismatch'
    END AS problem
FROM customer_event_timeline e
LEFT JOIN customer_event_timeline b ON b.customer_id = e.customer_id AND b.seq_no = e.seq_no - 1
WHERE problem IS NOT NULL
