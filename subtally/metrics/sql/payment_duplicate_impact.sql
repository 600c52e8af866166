SELECT
    CAST(r.month AS DATE) AS payment_month,
    raw_rows,
    raw_rows - versions AS copy_rows,
    versions - count(payment_id) AS outdated_rows,
    count(payment_id) AS kept_rows,
    raw_cash,
    coalesce(sum(amount) FILTER (status = 'succeeded'), 0) AS kept_cash,
    raw_cash - kept_cash AS overstated_cash
FROM (
    SELECT
        date_trunc('month', payment_date) AS month, count(*) AS raw_rows, count(DISTINCT m) AS versions,
        coalesce(sum(amount) FILTER (status = 'succeeded'), 0) AS raw_cash
    FROM payment_messages m
    GROUP BY 1
) r
LEFT JOIN stg_payments ON date_trunc('month', payment_date) IS NOT DISTINCT FROM r.month
GROUP BY r.month, raw_rows, versions, raw_cash
