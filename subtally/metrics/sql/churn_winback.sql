SELECT
    CAST(date_trunc('month', e.event_date) AS DATE) AS churn_month,
    count(*) AS cancellations,
    sum(e.previous_mrr) AS churned_mrr,
    count(n.seq_no) AS won_back,
    count(*) FILTER (n.event_date - e.event_date <= 90) AS won_back_90d,
    coalesce(sum(n.new_mrr), 0) AS regained_mrr,
    won_back / cancellations AS winback_rate,
    avg(n.event_date - e.event_date) AS mean_days_away
FROM customer_event_timeline e
LEFT JOIN customer_event_timeline n
    ON n.customer_id = e.customer_id AND n.seq_no = e.seq_no + 1 AND n.event_type = 'reactivated'
WHERE e.event_type = 'canceled'
GROUP BY 1
