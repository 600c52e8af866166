SELECT *, sum(net_mrr_change) OVER (ORDER BY event_month NULLS LAST) AS ending_mrr
FROM (SELECT event_month, sum(COLUMNS('mrr')) FROM movement_flows GROUP BY event_month)
