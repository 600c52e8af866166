SELECT DISTINCT ON (f.payment_id)
    f.payment_id, f.subscription_id, f.payment_date, f.amount,
    s.payment_id AS recovery_payment_id, s.amount AS recovered_amount,
    CAST(s.payment_date - f.payment_date AS INTEGER) AS days_to_recover
FROM stg_payments f
LEFT JOIN (SELECT * FROM stg_payments WHERE status = 'succeeded') s
    ON s.subscription_id = f.subscription_id AND s.payment_date BETWEEN f.payment_date + 1 AND f.payment_date + 14
WHERE f.status = 'failed' AND f.subscription_id IS NOT NULL AND f.payment_date IS NOT NULL
ORDER BY f.payment_id, s.payment_date, s.payment_id
