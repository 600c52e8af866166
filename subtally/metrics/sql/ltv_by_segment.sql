SELECT
    segment_type,
    segment_value,
    count(*) AS customers,
    count(*) FILTER (is_currently_active) AS active_customers,
    sum(lifetime_value) AS total_ltv,
    total_ltv / customers AS mean_ltv
FROM (
    SELECT
        *,
        unnest(['acquisition_channel', 'country', 'company_size', 'initial_tier', 'cohort_month', 'total'])
            AS segment_type,
        unnest([acquisition_channel, country, company_size, initial_tier, CAST(cohort_month AS VARCHAR), NULL])
            AS segment_value
    FROM dim_customers
)
GROUP BY 1, 2
