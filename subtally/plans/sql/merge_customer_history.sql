WITH observations AS (
    SELECT *, CAST(NULL AS DATE) AS valid_from FROM stg_customers
    UNION ALL
    SELECT
        customer_id, try_cast(regexp_extract(trim(signup_date), '^\d{4}-\d\d-\d\d$') AS DATE),
        coalesce(acquisition_channel, 'unknown'), trim(country), trim(company_size), exported_on
    FROM exported_customers
    WHERE customer_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, exported_on)
), changes AS (
    SELECT *
    FROM observations
    QUALIFY row(signup_date, acquisition_channel, country, company_size) IS DISTINCT FROM
        lag(row(signup_date, acquisition_channel, country, company_size))
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    CAST(row_number() OVER history AS INTEGER) AS version_no,
    * EXCLUDE (customer_id),
    lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
