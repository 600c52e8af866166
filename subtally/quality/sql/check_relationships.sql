WITH links AS (
    SELECT
        table_name, column_name, record_id, parent,
        if(column_name IN ('previous_plan_id', 'new_plan_id'), nullif(trim(cell), ''), cell) AS missing_id
    FROM raw_cells
    JOIN (
        VALUES
            ('raw_subscriptions', 'customer_id', 'raw_customers'),
            ('raw_subscriptions', 'plan_id', 'raw_plans'),
            ('raw_subscription_events', 'previous_plan_id', 'raw_plans'),
            ('raw_subscription_events', 'new_plan_id', 'raw_plans'),
            ('raw_subscription_events', 'subscription_id', 'raw_subscriptions'),
            ('raw_payments', 'subscription_id', 'raw_subscriptions')
    ) AS rules (table_name, column_name, parent) USING (table_name, column_name)
)
SELECT table_name, column_name, record_id, missing_id, count(*) AS row_count
FROM links l
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_rows r WHERE r.table_name = l.parent AND r.cells[1] = l.missing_id)
GROUP BY ALL
