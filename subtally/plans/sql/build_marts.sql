SELECT 'dim_customers' AS mart_name, count(*) AS row_count, coalesce(sum(lifetime_value), 0) AS control_total
FROM dim_customers
UNION ALL SELECT 'dim_plans', count(*), coalesce(sum(monthly_price), 0) FROM dim_plans
UNION ALL SELECT 'mrr_by_month', count(*), coalesce(sum(net_mrr_change), 0) FROM mrr_by_month
UNION ALL SELECT 'churn_by_tier', count(*), coalesce(sum(churned_mrr), 0) FROM churn_by_tier
UNION ALL SELECT 'payment_facts', count(*), coalesce(sum(amount), 0) FROM payment_facts
