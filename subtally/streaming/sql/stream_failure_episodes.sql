WITH attempts AS (
    SELECT DISTINCT payment_id, subscription_id, payment_date
    FROM payment_messages
    WHERE status = 'failed' AND subscription_id IS NOT NULL AND payment_date IS NOT NULL
), openings AS (
    SELECT DISTINCT subscription_id, payment_date AS first_failure
    FROM attempts a
    WHERE NOT EXISTS (
        SELECT 1 FROM attempts b
        WHERE b.subscription_id = a.subscription_id AND a.payment_date - b.payment_date BETWEEN 1 AND 7
    )
)
SELECT a.subscription_id, first_failure, max(payment_date) AS last_failure, count(*) AS attempts
FROM attempts a
ASOF JOIN openings o ON o.subscription_id = a.subscription_id AND payment_date >= first_failure
GROUP BY ALL
