-- Every day from the start of the earliest period through the day on which the books close.
SELECT CAST(unnest(generate_series(min(start_date), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS snapshot_date
FROM subscription_periods
