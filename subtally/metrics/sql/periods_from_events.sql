SELECT
    e.customer_id, e.seq_no, e.subscription_id, e.new_plan_id AS plan_id, e.new_mrr AS mrr,
    e.event_date AS start_date, n.event_date AS end_date,
    CASE WHEN n.seq_no IS NULL THEN 'active' WHEN n.event_type = 'canceled' THEN 'canceled' ELSE 'superseded' END
        AS status
FROM customer_event_timeline e
LEFT JOIN customer_event_timeline n ON n.customer_id = e.customer_id AND n.seq_no = e.seq_no + 1
WHERE e.event_type <> 'canceled'
