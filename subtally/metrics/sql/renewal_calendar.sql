WITH RECURSIVE charges AS (
    SELECT
        coalesce(p.tier, 'unknown') AS tier, start_date AS charge_date, mrr,
        if(billing_interval = 'monthly', 1, 12) AS step, least(valid_date, DATE '2025-12-31') AS final_day
    FROM subscription_periods p
    JOIN stg_plans USING (plan_id)
    WHERE mrr > 0 AND start_date <= DATE '2024-12-31' AND valid_date > DATE '2024-12-31'
        AND (end_date IS NULL AND status IN ('canceled', 'superseded')) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE (CAST(charge_date + to_months(step) AS DATE) AS charge_date)
    FROM charges
    WHERE charge_date <= final_day
)
SELECT
    CAST(date_trunc('month', charge_date) AS DATE) AS billing_month,
    tier,
    count(*) AS charges,
    sum(mrr * step) AS amount,
    count(*) FILTER (step = 12) AS yearly_renewals,
    coalesce(sum(mrr * step) FILTER (step = 12), 0) AS yearly_amount
FROM charges
WHERE charge_date BETWEEN DATE '2025-01-01' AND final_day
GROUP BY 1, 2
