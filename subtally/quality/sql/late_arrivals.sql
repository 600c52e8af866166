SELECT
    event_id, subscription_id, event_type, event_date, loaded_at,
    CAST(loaded_at - event_date AS INTEGER) AS lag_days, loaded_at > last_day(event_date) AS is_later_month
FROM loaded_events
WHERE loaded_at > event_date
