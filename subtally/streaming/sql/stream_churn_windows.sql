SELECT
    CAST(date_trunc('week', event_date) AS DATE) - days_back AS window_start,
    window_start + 28 AS window_end,
    tier,
    count(*) AS cancellations,
    sum(previous_mrr) AS churned_mrr
FROM booked_events, (VALUES (0), (7), (14), (21)) AS weeks (days_back)
WHERE movement_type = 'churn' AND event_date IS NOT NULL
GROUP BY window_start, tier
