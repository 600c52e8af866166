SELECT * REPLACE (
    try_cast(regexp_extract(trim(amount), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS amount,
    upper(trim(currency)) AS currency,
    lower(trim(status)) AS status,
    try_cast(regexp_extract(trim(payment_date), '^\d{4}-\d\d-\d\d$') AS DATE) AS payment_date
)
FROM raw_payments
