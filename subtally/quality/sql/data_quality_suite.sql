WITH ids (model_name, column_name, id) AS (
    SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_plans', 'plan_id', plan_id FROM dim_plans
    UNION ALL SELECT 'stg_subscriptions', 'subscription_id', subscription_id FROM stg_subscriptions
    UNION ALL SELECT 'payment_facts', 'payment_id', payment_id FROM payment_facts
), keys (model_name, column_name) AS (
    VALUES
        ('dim_customers', 'customer_id'), ('dim_plans', 'plan_id'),
        ('stg_subscriptions', 'subscription_id'), ('payment_facts', 'payment_id')
), results (test_kind, model_name, column_name, failures) AS (
    SELECT 'unique', model_name, column_name, count(id)
    FROM keys LEFT JOIN (SELECT * FROM ids GROUP BY ALL HAVING count(*) > 1) USING (model_name, column_name)
    GROUP BY model_name, column_name
    UNION ALL
    SELECT 'not_null', *, (SELECT count(*) FROM ids WHERE ids.model_name = keys.model_name AND id IS NULL) FROM keys
    UNION ALL
    SELECT 'accepted_values', 'payment_facts', 'status', count(DISTINCT status)
    FROM payment_facts WHERE status NOT IN ('succeeded', 'failed', 'refunded')
    UNION ALL
    SELECT 'accepted_values', 'dim_plans', 'tier', count(DISTINCT tier)
    FROM dim_plans WHERE tier NOT IN ('0', '1', '2', '3', '4')
    UNION ALL
    SELECT 'relationships', 'payment_facts', 'customer_id', count(customer_id)
    FROM payment_facts ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'relationships', 'stg_subscriptions', 'customer_id', count(customer_id)
    FROM stg_subscriptions ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'relationships', 'stg_subscriptions', 'plan_id', count(plan_id)
    FROM stg_subscriptions ANTI JOIN dim_plans USING (plan_id)
    UNION ALL
    SELECT 'relationships', 'payment_facts', 'subscription_id', count(subscription_id)
    FROM payment_facts ANTI JOIN stg_subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'relationships', 'stg_subscription_events', 'subscription_id', count(subscription_id)
    FROM stg_subscription_events ANTI JOIN stg_subscriptions USING (subscription_id)
)
SELECT *, failures = 0 AS passed FROM results
