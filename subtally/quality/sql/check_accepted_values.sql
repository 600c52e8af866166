SELECT table_name, column_name, lower(trim(cell)) AS bad_value, count(*) AS row_count
FROM raw_cells
JOIN (
    VALUES
        ('raw_payments', 'status', ['succeeded', 'failed', 'refunded']),
        ('raw_payments', 'currency', ['usd']),
        ('raw_plans', 'tier', ['0', '1', '2', '3', '4']),
        ('raw_plans', 'billing_interval', ['monthly', 'annual']),
        ('raw_subscriptions', 'status', ['active', 'canceled', 'superseded']),
        ('raw_subscription_events', 'event_type', ['created', 'reactivated', 'upgraded', 'downgraded', 'canceled'])
) AS rules (table_name, column_name, accepted) USING (table_name, column_name)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
