WITH deltas AS (
    SELECT
        CAST(date_trunc('month', coalesce(loaded_at, event_date)) AS DATE) AS load_month, event_month,
        count(*) AS movements, sum(booked_mrr) AS net_delta
    FROM booked_events
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(known.net_delta) FILTER (known.event_month = d.event_month) AS net_mrr_change,
    sum(known.net_delta) AS ending_mrr,
    d.event_month < d.load_month AS is_restatement
FROM deltas d
JOIN deltas known ON known.load_month <= d.load_month AND known.event_month <= d.event_month
GROUP BY d.load_month, d.event_month, d.movements, d.net_delta
