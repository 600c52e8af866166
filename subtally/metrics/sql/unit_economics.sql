WITH months AS (
    SELECT
        *,
        coalesce(contraction_mrr + churned_mrr, 0) AS lost,
        (SELECT sum(net_mrr_change) FROM mrr_by_month earlier WHERE earlier.event_month < snapshot_month) AS opening
    FROM mrr_snapshot
    LEFT JOIN mrr_by_month ON event_month = snapshot_month
)
SELECT
    snapshot_month,
    CAST(mrr * 12 AS DECIMAL(38, 2)) AS annual_recurring_revenue,
    mrr / nullif(paying_customers, 0) AS mrr_per_paying_customer,
    (new_mrr + expansion_mrr + reactivation_mrr) / nullif(lost, 0) AS quick_ratio,
    lost / nullif(opening, 0) AS gross_mrr_churn_rate,
    (lost - coalesce(expansion_mrr, 0)) / nullif(opening, 0) AS net_mrr_churn_rate
FROM months
