SELECT
    previous_plan_id,
    new_plan_id,
    count(*) AS moves,
    count(DISTINCT customer_id) AS customers,
    sum(m.mrr_change) AS mrr_change,
    count(*) FILTER (event_type = CASE sign(m.mrr_change) WHEN -1 THEN 'upgraded' WHEN 1 THEN 'downgraded' END)
        AS contrary_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_plan_id) AS origin_share
FROM mrr_movements m
WHERE previous_plan_id <> new_plan_id
GROUP BY 1, 2
