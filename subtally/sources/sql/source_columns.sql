SELECT * FROM (
    VALUES
        ('customers', ['customer_id', 'signup_date', 'acquisition_channel', 'country', 'company_size', 'email']),
        ('plans', ['plan_id', 'plan_name', 'tier', 'monthly_price', 'billing_interval']),
        ('subscriptions', ['subscription_id', 'customer_id', 'plan_id', 'start_date', 'end_date', 'status']),
        ('subscription_events', [
            'event_id', 'subscription_id', 'event_type', 'event_date', 'previous_plan_id', 'new_plan_id', 'loaded_at'
        ]),
        ('payments', ['payment_id', 'subscription_id', 'amount', 'currency', 'status', 'payment_date'])
) AS sources (source_name, expected)
