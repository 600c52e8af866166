-- Each state with its months, mean MRR and current customers.
SELECT
    state,
    count(*) AS customer_months,
    avg(mrr) AS mean_mrr,
    count(*) FILTER (snapshot_month = DATE '2024-12-01') AS current_customers
FROM customer_mrr_by_month
GROUP BY state
