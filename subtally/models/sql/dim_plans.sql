SELECT plan_id, plan_name, tier, monthly_price, billing_interval FROM stg_plans
