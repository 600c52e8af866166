WITH RECURSIVE charges AS (
    SELECT
        subscription_id, 1 AS charge_no, customer_id, plan_id, start_date AS charge_date, mrr,
        if(billing_interval = 'monthly', 1, 12) AS step, least(valid_date, DATE '2024-12-31') AS final_day
    FROM subscription_periods
    JOIN stg_plans USING (plan_id)
    WHERE mrr > 0
    UNION ALL
    SELECT * REPLACE (charge_no + 1 AS charge_no, CAST(charge_date + to_months(step) AS DATE) AS charge_date)
    FROM charges
    WHERE charge_date <= final_day
)
SELECT subscription_id, charge_no, customer_id, plan_id, charge_date, CAST(mrr * step AS DECIMAL(12, 2)) AS amount
FROM charges
WHERE charge_date <= final_day
