WITH deliveries AS (
    SELECT source_name, count(*) FILTER (is_malformed) AS rejected FROM split_lines GROUP BY source_name
), stored AS (
    SELECT source_name, column_name, fields[list_position(names, column_name)] AS cell, 1 AS is_row
    FROM split_lines
    JOIN (SELECT source_name, unnest(expected) AS column_name FROM source_columns) USING (source_name)
    WHERE is_record
    UNION ALL
    SELECT table_name[5:], column_name, cell, 1
    FROM raw_cells
    WHERE table_name[5:] NOT IN (SELECT source_name FROM deliveries)
)
SELECT
    source_name,
    column_name,
    if(rejected IS NULL, 'skipped', 'loaded') AS status,
    count(is_row) AS row_count,
    count(is_row) - count(cell) AS null_count,
    CAST(coalesce(sum(length(cell)), 0) AS BIGINT) AS total_chars,
    coalesce(rejected, 0) AS rejected_lines
FROM (SELECT source_name, unnest(expected) AS column_name FROM source_columns)
LEFT JOIN deliveries USING (source_name)
LEFT JOIN stored USING (source_name, column_name)
GROUP BY source_name, column_name, rejected
