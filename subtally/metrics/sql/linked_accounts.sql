WITH RECURSIVE contacts AS (
    SELECT
        customer_id,
        translate(trim(piece), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_customers, unnest(string_split(email, ';')) AS pieces (piece)
    WHERE contains(piece, '@')
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM raw_customers
    UNION
    SELECT b.customer_id, r.other_id
    FROM reachable r
    JOIN contacts a USING (customer_id)
    JOIN contacts b USING (address)
    WHERE r.other_id < b.customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(lifetime_value) OVER (PARTITION BY group_id) AS group_ltv
FROM (SELECT customer_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
JOIN dim_customers USING (customer_id)
