WITH days AS (
    SELECT payment_date, count(*) AS payments, count(*) FILTER (status = 'failed') AS failures
    FROM stg_payments
    WHERE payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    d.failures / d.payments AS failure_rate,
    sum(b.failures) / sum(b.payments) AS baseline_rate,
    (d.failures >= 5 AND d.failures * sum(b.payments) > 3 * sum(b.failures) * d.payments) IS TRUE AS is_spike
FROM days d
LEFT JOIN days b ON b.payment_date BETWEEN d.payment_date - 28 AND d.payment_date - 1
GROUP BY d.payment_date, d.payments, d.failures
