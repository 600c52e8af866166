SELECT
    cohort_month,
    months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (p.mrr > 0) AS paying_customers,
    coalesce(sum(p.mrr), 0) AS mrr,
    active_customers / cohort_size AS retention
FROM cohort_calendar
LEFT JOIN (SELECT * FROM month_end_periods JOIN stg_customers USING (customer_id)) p
    ON date_trunc('month', signup_date) = cohort_month AND snapshot_month = calendar_month
GROUP BY 1, 2, 3
