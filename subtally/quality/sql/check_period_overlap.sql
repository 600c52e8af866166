SELECT
    subscription_id, customer_id, start_date, end_date, earlier_end,
    CAST(greatest(least(own_end, earlier_end) - start_date, 0) AS INTEGER) AS overlap_days
FROM (
    SELECT
        *,
        coalesce(end_date, DATE '2099-12-31') AS own_end,
        max(own_end) OVER (
            PARTITION BY customer_id ORDER BY start_date, own_end, subscription_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_end
    FROM stg_subscriptions
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
)
WHERE start_date < earlier_end
