SELECT
    report_month,
    (SELECT coalesce(sum(e.net_mrr_change), 0) FROM mrr_by_month e WHERE e.event_month <= report_month) AS ending_mrr,
    coalesce(b.net_mrr_change, 0) AS net_mrr_change,
    coalesce(b.net_mrr_change, 0)
        / (SELECT nullif(sum(e.net_mrr_change), 0) FROM mrr_by_month e WHERE e.event_month < report_month)
        AS mrr_growth,
    coalesce(b.churned_mrr, 0) AS churned_mrr,
    cash.*,
    signups.*
FROM (
    SELECT event_month AS report_month FROM mrr_by_month
    UNION SELECT payment_month FROM payment_facts
    UNION SELECT cohort_month FROM dim_customers
)
LEFT JOIN mrr_by_month b ON b.event_month = report_month,
LATERAL (
    SELECT
        count(*) AS payments, coalesce(sum(amount) FILTER (status = 'succeeded'), 0) AS collected_cash,
        avg(is_successful_payment) AS success_rate
    FROM payment_facts
    WHERE payment_month = report_month
) cash,
LATERAL (
    SELECT count(*) AS new_customers, coalesce(sum(lifetime_value), 0) AS cohort_ltv
    FROM dim_customers
    WHERE cohort_month = report_month
) signups
WHERE report_month IS NOT NULL
