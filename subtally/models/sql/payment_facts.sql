SELECT
    payment_id,
    subscription_id,
    (SELECT customer_id FROM stg_subscriptions s WHERE s.subscription_id = p.subscription_id) AS customer_id,
    payment_date,
    CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
    amount,
    currency,
    status,
    if(status = 'succeeded', 1, 0) AS is_successful_payment,
    if(status = 'failed', 1, 0) AS is_failed_payment,
    if(status = 'refunded', 1, 0) AS is_refunded_payment
FROM stg_payments p
