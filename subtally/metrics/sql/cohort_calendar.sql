-- Each signup cohort with its size, for every month from its own until the books close.
SELECT
    cohort_month, CAST(age AS INTEGER) AS months_since, cohort_size,
    CAST(cohort_month + to_months(months_since) AS DATE) AS calendar_month
FROM (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size
    FROM stg_customers
    GROUP BY 1
),
unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-12-01'))) AS ages (age)
