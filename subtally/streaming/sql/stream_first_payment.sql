SELECT
    e.subscription_id,
    event_date AS start_date,
    min(payment_date) AS first_paid_on,
    CAST(first_paid_on - event_date AS INTEGER) AS days_to_pay
FROM priced_events e
LEFT JOIN (SELECT * FROM payment_messages WHERE status = 'succeeded') p
    ON p.subscription_id = e.subscription_id AND payment_date BETWEEN event_date AND event_date + 14
WHERE event_type IN ('created', 'reactivated') AND new_mrr > 0
    AND e.subscription_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY e.subscription_id, event_date
