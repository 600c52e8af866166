SELECT
    *,
    CAST(sum(signups) OVER months AS BIGINT) AS cumulative_signups,
    signups / nullif(sum(signups) OVER (PARTITION BY year(signup_month)), 0) AS year_share,
    (signups - lag(signups) OVER months) / nullif(lag(signups) OVER months, 0) AS growth
FROM (
    SELECT CAST(month AS DATE) AS signup_month, count(signup_date) AS signups
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(signup_date)), max(signup_date), INTERVAL 1 MONTH))
            AS month
        FROM stg_customers
    )
    LEFT JOIN stg_customers ON date_trunc('month', signup_date) = month
    GROUP BY month
)
WINDOW months AS (ORDER BY signup_month)
