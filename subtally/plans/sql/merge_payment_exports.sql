WITH versions AS (
    SELECT * FROM stg_payments
    UNION ALL
    SELECT
        fields[list_position(names, 'payment_id')] AS payment_id,
        fields[list_position(names, 'subscription_id')],
        try_cast(regexp_extract(trim(fields[list_position(names, 'amount')]), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)),
        upper(trim(fields[list_position(names, 'currency')])),
        lower(trim(fields[list_position(names, 'status')])),
        try_cast(regexp_extract(trim(fields[list_position(names, 'payment_date')]), '^\d{4}-\d\d-\d\d$') AS DATE)
    FROM split_lines
    WHERE source_name = 'payments' AND is_record AND payment_id IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (payment_id) *
    FROM versions
    ORDER BY payment_id, payment_date DESC NULLS LAST, amount DESC NULLS LAST,
        status NULLS LAST, currency NULLS LAST, subscription_id NULLS LAST
)
SELECT
    w.*,
    CASE WHEN s.payment_id IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END
        AS change_type
FROM winners w
LEFT JOIN stg_payments s ON s.payment_id = w.payment_id
