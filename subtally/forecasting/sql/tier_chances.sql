-- The monthly chance of each move. A state that starts no pair of months stays where it is.
SELECT
    state,
    coalesce(next_state, state) AS next_state,
    coalesce(moves / sum(moves) OVER (PARTITION BY state), 1) AS chance
FROM tier_states
LEFT JOIN (
    SELECT a.state, b.state AS next_state, count(*) AS moves
    FROM customer_mrr_by_month a
    JOIN customer_mrr_by_month b
        ON b.customer_id = a.customer_id AND b.snapshot_month = a.snapshot_month + INTERVAL 1 MONTH
    GROUP BY ALL
) USING (state)
