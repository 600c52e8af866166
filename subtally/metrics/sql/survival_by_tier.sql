WITH lives AS (
    SELECT
        coalesce(tier, 'unknown') AS tier,
        CAST(least(valid_date, DATE '2024-12-31') - start_date AS INTEGER) AS days,
        status = 'canceled' AND end_date <= DATE '2024-12-31' AS has_churned
    FROM subscription_periods
    WHERE days >= 0
)
SELECT
    tier,
    duration_days,
    at_risk,
    churned,
    product(1 - churned / at_risk) OVER (PARTITION BY tier ORDER BY duration_days) AS survival
FROM (SELECT tier, days AS duration_days, count(*) AS churned FROM lives WHERE has_churned GROUP BY ALL) d,
LATERAL (SELECT count(*) AS at_risk FROM lives l WHERE l.tier = d.tier AND l.days >= d.duration_days)
