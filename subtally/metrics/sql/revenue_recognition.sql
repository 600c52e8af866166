WITH shares AS (
    SELECT
        p.*,
        if(billing_interval = 'annual', 12, 1) AS months,
        CAST(amount * 100 AS BIGINT) // 12 * 0.01 AS twelfth,
        unnest(range(months)) AS age
    FROM stg_payments p
    LEFT JOIN stg_subscriptions USING (subscription_id)
    LEFT JOIN stg_plans USING (plan_id)
    WHERE p.status = 'succeeded' AND amount IS NOT NULL AND payment_date IS NOT NULL
)
SELECT *, sum(cash - recognized) OVER (PARTITION BY currency ORDER BY revenue_month) AS deferred_balance
FROM (
    SELECT
        currency,
        CAST(date_trunc('month', payment_date) + to_months(CAST(age AS INTEGER)) AS DATE) AS revenue_month,
        sum(if(age = 0, amount, 0)) AS cash,
        sum(if(age = months - 1, amount - twelfth * age, twelfth)) AS recognized
    FROM shares
    GROUP BY ALL
)
