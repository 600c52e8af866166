WITH entries AS (
    SELECT 'churned_mrr_per_month' AS check_name, event_month::TEXT AS key, churned_mrr AS stated, 0 AS detailed
    FROM mrr_by_month
    UNION ALL
    SELECT 'churned_mrr_per_month', event_month::TEXT, NULL, churned_mrr FROM churn_by_tier
    UNION ALL
    SELECT 'lifetime_value_per_customer', customer_id, lifetime_value, 0 FROM dim_customers
    UNION ALL
    SELECT 'lifetime_value_per_customer', customer_id, NULL, coalesce(amount, 0)
    FROM payment_facts
    WHERE status = 'succeeded' AND customer_id IS NOT NULL
), keys AS (
    SELECT check_name, sum(stated) AS stated, sum(detailed) AS detailed FROM entries GROUP BY check_name, key
)
SELECT
    check_name,
    count(detailed) AS compared,
    count(*) FILTER (stated <> detailed) AS mismatches,
    count(detailed) - count(stated) AS missing_keys,
    coalesce(sum(stated), 0) AS summary_total,
    coalesce(sum(detailed), 0) AS detail_total,
    mismatches + missing_keys = 0 AS passed
FROM (VALUES ('churned_mrr_per_month'), ('lifetime_value_per_customer')) AS checks (check_name)
LEFT JOIN keys USING (check_name)
GROUP BY check_name
