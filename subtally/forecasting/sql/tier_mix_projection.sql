WITH RECURSIVE mix AS (
    SELECT state, 0 AS months_ahead, CAST(current_customers AS DOUBLE) AS expected_customers FROM tier_states
    UNION ALL
    SELECT next_state, months_ahead + 1, sum(expected_customers * chance)
    FROM mix
    JOIN tier_chances USING (state)
    WHERE months_ahead < 36
    GROUP BY ALL
)
SELECT state, months_ahead, expected_customers, expected_customers * mean_mrr AS expected_mrr
FROM mix
JOIN tier_states USING (state)
