SELECT
    payment_id,
    customer_id,
    payment_date,
    amount,
    row_number() OVER history AS payment_no,
    sum(amount) OVER history AS cash_to_date,
    sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date RANGE INTERVAL 89 DAYS PRECEDING) AS cash_90d
FROM payment_facts
WHERE status = 'succeeded' AND customer_id IS NOT NULL AND payment_date IS NOT NULL AND amount IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
