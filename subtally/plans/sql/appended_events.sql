-- The exported events that the log does not hold yet, once each.
SELECT
    fields[list_position(names, 'event_id')] AS event_id,
    fields[list_position(names, 'subscription_id')] AS subscription_id,
    lower(trim(fields[list_position(names, 'event_type')])) AS event_type,
    try_cast(regexp_extract(trim(fields[list_position(names, 'event_date')]), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS event_date,
    nullif(trim(fields[list_position(names, 'previous_plan_id')]), '') AS previous_plan_id,
    nullif(trim(fields[list_position(names, 'new_plan_id')]), '') AS new_plan_id
FROM split_lines
WHERE source_name = 'subscription_events' AND is_record AND event_id IS NOT NULL
EXCEPT
SELECT * FROM stg_subscription_events
