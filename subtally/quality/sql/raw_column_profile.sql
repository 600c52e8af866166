SELECT
    table_name,
    column_name,
    count(record_id) AS row_count,
    count(record_id) - count(cell) AS null_count,
    count(*) FILTER (trim(cell) = '') AS blank_count,
    count(*) FILTER (trim(cell) <> cell) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    count(DISTINCT translate(trim(cell), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS distinct_cleaned,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM (SELECT 'raw_' || source_name AS table_name, unnest(expected) AS column_name FROM source_columns)
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
