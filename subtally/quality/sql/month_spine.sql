WITH dated AS (
    SELECT
        column_name,
        date_trunc('month', try_cast(regexp_extract(trim(cell), '^\d{4}-\d\d-\d\d$') AS DATE)) AS month
    FROM raw_cells
    WHERE column_name IN ('signup_date', 'start_date', 'event_date', 'payment_date')
)
SELECT
    CAST(month AS DATE) AS month_start,
    last_day(month) AS month_end,
    count(*) FILTER (column_name = 'signup_date') AS customer_rows,
    count(*) FILTER (column_name = 'start_date') AS subscription_rows,
    count(*) FILTER (column_name = 'event_date') AS event_rows,
    count(*) FILTER (column_name = 'payment_date') AS payment_rows
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated)
LEFT JOIN dated USING (month)
GROUP BY month
