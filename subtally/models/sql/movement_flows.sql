-- What each movement adds to each column of the MRR bridge.
SELECT
    customer_id,
    event_month,
    if(kind = 'new', booked_mrr, 0) AS new_mrr,
    if(kind = 'expansion', booked_mrr, 0) AS expansion_mrr,
    if(kind = 'reactivation', booked_mrr, 0) AS reactivation_mrr,
    if(kind = 'contraction', abs(booked_mrr), 0) AS contraction_mrr,
    if(kind = 'churn', -booked_mrr, 0) AS churned_mrr,
    booked_mrr AS net_mrr_change
FROM booked_events
