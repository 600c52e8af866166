SELECT
    subscription_id,
    CAST(month AS DATE) AS billing_month,
    coalesce(charged, 0) AS expected_amount,
    coalesce(paid, 0) AS collected_amount,
    collected_amount - expected_amount AS difference,
    CASE
        WHEN expected_amount = 0 THEN 'unexpected'
        WHEN collected_amount = 0 THEN 'unpaid'
        WHEN difference < 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS finding
FROM (
    SELECT subscription_id, date_trunc('month', charge_date) AS month, sum(amount) AS charged
    FROM billing_schedule
    GROUP BY ALL
)
FULL JOIN (
    SELECT subscription_id, date_trunc('month', payment_date) AS month, sum(amount) AS paid
    FROM stg_payments
    WHERE status = 'succeeded' AND payment_date <= DATE '2024-12-31' AND subscription_id IS NOT NULL
    GROUP BY ALL
) USING (subscription_id, month)
WHERE difference <> 0
