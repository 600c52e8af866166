-- Each state pays its MRR into a null state that keeps it. Squaring the discounted moves twelve times
-- looks 4,096 months ahead, where the discount has left less than one part in 10^17.
WITH RECURSIVE moves (squarings, state, next_state, weight) AS (
    (
        SELECT 0, state, next_state, 0.99 * chance FROM tier_chances
        UNION ALL SELECT 0, state, NULL, mean_mrr FROM tier_states
        UNION ALL SELECT 0, NULL, NULL, 1
    )
    UNION ALL
    SELECT a.squarings + 1, a.state, b.next_state, sum(a.weight * b.weight)
    FROM moves a
    JOIN moves b ON b.state IS NOT DISTINCT FROM a.next_state
    WHERE a.squarings < 12
    GROUP BY ALL
)
SELECT
    state, customer_months, mean_mrr, weight AS expected_value, current_customers,
    current_customers * weight AS portfolio_value
FROM tier_states
JOIN moves USING (state)
WHERE squarings = 12 AND next_state IS NULL
