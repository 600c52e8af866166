WITH points AS (
    SELECT
        acquisition_channel, country, month_no,
        coalesce(arg_max(ending_mrr, event_month) FILTER (event_month <= make_date(2024, month_no, 1)), 0) AS balance
    FROM mrr_bridge_by_segment, range(1, 13) AS months (month_no)
    WHERE segment_level = 'channel_country' AND event_month <= DATE '2024-12-01'
    GROUP BY 1, 2, 3
)
SELECT
    acquisition_channel,
    country,
    make_date(2025, ahead, 1) AS forecast_month,
    arg_max(balance, month_no) AS last_mrr,
    greatest(regr_intercept(balance, month_no) + regr_slope(balance, month_no) * (12 + ahead), 0) AS forecast_mrr
FROM points, range(1, 7) AS horizon (ahead)
GROUP BY acquisition_channel, country, ahead
