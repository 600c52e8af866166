SELECT *, (ending_mrr - lag(ending_mrr) OVER periods) / nullif(lag(ending_mrr) OVER periods, 0) AS growth
FROM (
    SELECT
        grain,
        CAST(date_trunc(grain, event_month) AS DATE) AS period_start,
        sum(COLUMNS(* EXCLUDE (grain, event_month, ending_mrr))),
        last(ending_mrr ORDER BY event_month) AS ending_mrr
    FROM mrr_by_month, (VALUES ('quarter'), ('year')) AS grains (grain)
    WHERE event_month IS NOT NULL
    GROUP BY 1, 2
)
WINDOW periods AS (PARTITION BY grain ORDER BY period_start)
