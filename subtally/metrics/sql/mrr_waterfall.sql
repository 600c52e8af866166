SELECT
    event_month,
    unnest(['new', 'expansion', 'contraction', 'churn', 'reactivation']) AS component,
    unnest([1, 2, 3, 4, 5]) AS step_no,
    unnest([new_mrr, expansion_mrr, -contraction_mrr, -churned_mrr, reactivation_mrr]) AS amount
FROM mrr_by_month
WHERE event_month IS NOT NULL
