SELECT
    country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank_no,
    customer_id,
    lifetime_value,
    is_currently_active,
    lifetime_value / sum(lifetime_value) OVER (PARTITION BY country) AS country_share
FROM dim_customers
WHERE lifetime_value > 0
QUALIFY rank_no <= 10
