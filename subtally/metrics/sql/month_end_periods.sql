-- Each month paired with every period that covers its last day, or with nulls if none does.
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_month, p.*
FROM snapshot_days
LEFT JOIN subscription_periods p ON start_date <= snapshot_date AND snapshot_date < valid_date
WHERE snapshot_date = last_day(snapshot_date)
