SELECT * REPLACE (
    lower(trim(event_type)) AS event_type,
    try_cast(regexp_extract(trim(event_date), '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
    nullif(trim(previous_plan_id), '') AS previous_plan_id,
    nullif(trim(new_plan_id), '') AS new_plan_id,
    try_cast(regexp_extract(trim(loaded_at), '^\d{4}-\d\d-\d\d$') AS DATE) AS loaded_at
)
FROM raw_subscription_events
