WITH RECURSIVE periods AS (
    SELECT *, row_number() OVER (ORDER BY start_date, end_date NULLS LAST, subscription_id) AS place
    FROM stg_subscriptions
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
), links AS (
    SELECT p.subscription_id, p.customer_id, p.start_date, arg_max(c.subscription_id, c.place) AS predecessor_id
    FROM periods p
    LEFT JOIN periods c
        ON c.customer_id = p.customer_id AND c.end_date = p.start_date
        AND c.place < p.place AND c.status = 'superseded'
    GROUP BY ALL
), chains AS (
    SELECT
        subscription_id, customer_id, predecessor_id,
        subscription_id AS root_id, start_date AS chain_start, 0 AS plan_changes
    FROM links
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.subscription_id, l.customer_id, l.predecessor_id, root_id, chain_start, plan_changes + 1
    FROM links l
    JOIN chains c ON c.subscription_id = l.predecessor_id
)
SELECT * FROM chains
