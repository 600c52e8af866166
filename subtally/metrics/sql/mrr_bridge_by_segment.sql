SELECT
    *,
    sum(net_mrr_change) OVER (
        PARTITION BY segment_level, acquisition_channel, country ORDER BY event_month
    ) AS ending_mrr
FROM (
    SELECT
        segment_level,
        if(segment_level LIKE 'channel%', coalesce(acquisition_channel, 'unknown'), NULL) AS acquisition_channel,
        if(segment_level LIKE '%country', coalesce(country, 'unknown'), NULL) AS country,
        event_month,
        sum(COLUMNS('mrr'))
    FROM movement_flows
    LEFT JOIN stg_customers USING (customer_id),
    (VALUES ('channel_country'), ('channel'), ('country'), ('total')) AS levels (segment_level)
    WHERE event_month IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
