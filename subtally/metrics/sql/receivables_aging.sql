SELECT
    subscription_id,
    charge_no,
    customer_id,
    charge_date,
    amount,
    CAST(least(amount, sum(amount) OVER oldest_first - greatest(cash, 0)) AS DECIMAL(12, 2)) AS unpaid_amount,
    CAST(DATE '2024-12-31' - charge_date AS INTEGER) AS days_overdue,
    CASE
        WHEN days_overdue > 90 THEN '91+'
        WHEN days_overdue > 60 THEN '61-90'
        WHEN days_overdue > 30 THEN '31-60'
        ELSE '0-30'
    END AS age_band
FROM billing_schedule
LEFT JOIN (
    SELECT subscription_id, sum(amount) AS cash
    FROM stg_payments
    WHERE status = 'succeeded' AND payment_date <= DATE '2024-12-31'
    GROUP BY ALL
) USING (subscription_id)
WINDOW oldest_first AS (PARTITION BY subscription_id ORDER BY charge_no)
QUALIFY sum(amount) OVER oldest_first > greatest(cash, 0)
