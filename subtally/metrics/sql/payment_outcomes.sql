SELECT *, payments / sum(payments) OVER (PARTITION BY payment_month) AS payment_share
FROM (
    SELECT
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, status,
        count(*) AS payments, coalesce(sum(amount), 0) AS amount
    FROM stg_payments
    GROUP BY ALL
)
