WITH versions AS (
    SELECT *, CAST(NULL AS DATE) AS exported_on, 0 AS line_id FROM stg_subscriptions
    UNION ALL
    SELECT
        fields[list_position(names, 'subscription_id')] AS subscription_id,
        fields[list_position(names, 'customer_id')],
        fields[list_position(names, 'plan_id')],
        try_cast(regexp_extract(trim(fields[list_position(names, 'start_date')]), '^\d{4}-\d\d-\d\d$') AS DATE),
        try_cast(regexp_extract(trim(fields[list_position(names, 'end_date')]), '^\d{4}-\d\d-\d\d$') AS DATE),
        lower(trim(fields[list_position(names, 'status')])),
        exported_on,
        line_id
    FROM split_lines
    WHERE source_name = 'subscriptions' AND is_record AND subscription_id IS NOT NULL
)
SELECT DISTINCT ON (v.subscription_id)
    v.* EXCLUDE (line_id),
    CASE
        WHEN s.subscription_id IS NULL THEN 'inserted'
        WHEN (v.customer_id, v.plan_id, v.start_date, v.end_date, v.status)
            IS DISTINCT FROM (s.customer_id, s.plan_id, s.start_date, s.end_date, s.status) THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM versions v
LEFT JOIN stg_subscriptions s ON s.subscription_id = v.subscription_id
ORDER BY v.subscription_id, exported_on DESC NULLS LAST, line_id DESC
