-- Every row of every raw table, as a list of column names and a list of values.
SELECT
    'raw_customers' AS table_name,
    ['customer_id', 'signup_date', 'acquisition_channel', 'country', 'company_size', 'email'] AS names,
    [customer_id, signup_date, acquisition_channel, country, company_size, email] AS cells
FROM raw_customers
UNION ALL
SELECT
    'raw_plans',
    ['plan_id', 'plan_name', 'tier', 'monthly_price', 'billing_interval'],
    [plan_id, plan_name, tier, monthly_price, billing_interval]
FROM raw_plans
UNION ALL
SELECT
    'raw_subscriptions',
    ['subscription_id', 'customer_id', 'plan_id', 'start_date', 'end_date', 'status'],
    [subscription_id, customer_id, plan_id, start_date, end_date, status]
FROM raw_subscriptions
UNION ALL
SELECT
    'raw_subscription_events',
    ['event_id', 'subscription_id', 'event_type', 'event_date', 'previous_plan_id', 'new_plan_id', 'loaded_at'],
    [event_id, subscription_id, event_type, event_date, previous_plan_id, new_plan_id, loaded_at]
FROM raw_subscription_events
UNION ALL
SELECT
    'raw_payments',
    ['payment_id', 'subscription_id', 'amount', 'currency', 'status', 'payment_date'],
    [payment_id, subscription_id, amount, currency, status, payment_date]
FROM raw_payments
