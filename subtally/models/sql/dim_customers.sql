SELECT
    *,
    (SELECT count(*) FROM stg_subscriptions s WHERE s.customer_id = c.customer_id) AS total_subscriptions,
    (
        SELECT coalesce(sum(amount), 0) FROM payment_facts f
        WHERE f.customer_id = c.customer_id AND f.status = 'succeeded'
    ) AS lifetime_value,
    EXISTS (
        SELECT 1 FROM stg_subscriptions s WHERE s.customer_id = c.customer_id AND s.status = 'active'
    ) AS is_currently_active
FROM customer_cohorts c
