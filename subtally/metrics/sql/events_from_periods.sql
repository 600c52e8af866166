WITH steps AS (
    SELECT
        *,
        lag(plan_id) OVER history AS old_plan,
        CASE WHEN old_plan IS NULL THEN 'created' WHEN lag(status) OVER history = 'canceled' THEN 'reactivated' END
            AS fresh_start,
        coalesce(nullif(sign(tier_no - lag(tier_no) OVER history), 0), sign(price - lag(price) OVER history))
            AS direction
    FROM (
        SELECT *, try_cast(regexp_extract(tier, '^\d+$') AS HUGEINT) AS tier_no, coalesce(mrr, 0) AS price
        FROM subscription_periods
        WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    )
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, valid_date, subscription_id)
)
SELECT
    subscription_id,
    coalesce(fresh_start, ['downgraded', 'renewed', 'upgraded'][direction + 2]) AS event_type,
    customer_id,
    start_date AS event_date,
    if(fresh_start IS NULL, old_plan, NULL) AS previous_plan_id,
    plan_id AS new_plan_id
FROM steps
UNION ALL
SELECT subscription_id, 'canceled', customer_id, end_date, plan_id, NULL
FROM steps
WHERE status = 'canceled' AND end_date IS NOT NULL
