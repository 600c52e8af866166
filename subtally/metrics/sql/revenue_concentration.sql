SELECT *, sum(total_ltv) OVER (ORDER BY percentile_no) / nullif(sum(total_ltv) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        CAST(1 + 100 * (place - 1) // everyone AS INTEGER) AS percentile_no,
        count(*) AS customers,
        sum(lifetime_value) AS total_ltv,
        min(lifetime_value) AS min_ltv,
        max(lifetime_value) AS max_ltv
    FROM (
        SELECT *, row_number() OVER (ORDER BY lifetime_value DESC) AS place, count(*) OVER () AS everyone
        FROM dim_customers
    )
    GROUP BY 1
)
