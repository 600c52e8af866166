SELECT
    today.snapshot_month,
    count(*) AS base_customers,
    count(*) FILTER (today.mrr > 0) AS retained_customers,
    sum(past.mrr) AS base_mrr,
    sum(today.mrr) AS current_mrr,
    current_mrr / base_mrr AS net_retention,
    sum(least(today.mrr, past.mrr)) / base_mrr AS gross_retention
FROM customer_mrr_by_month past
JOIN customer_mrr_by_month today
    ON today.customer_id = past.customer_id AND today.snapshot_month = past.snapshot_month + INTERVAL 1 YEAR
WHERE past.mrr > 0
GROUP BY 1
