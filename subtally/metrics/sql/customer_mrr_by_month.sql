WITH balances AS (
    SELECT
        customer_id,
        snapshot_month,
        coalesce(sum(p.mrr), 0) AS mrr,
        first(
            if(subscription_id IS NULL, 'inactive', coalesce(tier, 'unknown'))
            ORDER BY coalesce(p.mrr, 0) DESC, coalesce(tier, 'unknown')
        ) AS state
    FROM (SELECT customer_id, min(snapshot_month) AS first_month FROM month_end_periods GROUP BY customer_id)
    JOIN (SELECT DISTINCT snapshot_month FROM month_end_periods) ON snapshot_month >= first_month
    LEFT JOIN month_end_periods p USING (customer_id, snapshot_month)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    snapshot_month,
    mrr,
    coalesce(lag(mrr) OVER history, 0) AS previous_mrr,
    state,
    CASE
        WHEN mrr = previous_mrr THEN 'none'
        WHEN sum(abs(mrr)) OVER history = abs(mrr) THEN 'new'
        WHEN previous_mrr = 0 THEN 'reactivation'
        WHEN mrr = 0 THEN 'churn'
        WHEN mrr > previous_mrr THEN 'expansion'
        ELSE 'contraction'
    END AS change_type
FROM balances
WINDOW history AS (PARTITION BY customer_id ORDER BY snapshot_month)
