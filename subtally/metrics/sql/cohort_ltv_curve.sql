SELECT
    *,
    sum(cash) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_cash,
    cumulative_cash / cohort_size AS cash_per_customer
FROM (
    SELECT cohort_month, months_since, cohort_size, coalesce(sum(amount), 0) AS cash
    FROM cohort_calendar
    LEFT JOIN (
        SELECT * FROM payment_facts JOIN stg_customers USING (customer_id)
        WHERE status = 'succeeded' AND payment_date IS NOT NULL
    ) ON date_trunc('month', signup_date) = cohort_month
        AND date_trunc('month', greatest(payment_date, signup_date)) = calendar_month
    GROUP BY ALL
)
