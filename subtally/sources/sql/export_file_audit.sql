SELECT
    source_name,
    file_name,
    data_lines,
    malformed_lines,
    coalesce(list_aggregate(list_sort(missing), 'string_agg', ','), '') AS missing_columns,
    coalesce(list_aggregate(list_sort(list_distinct(extra)), 'string_agg', ','), '') AS extra_columns,
    missing_columns = '' AND extra_columns = '' AND malformed_lines = 0 AS is_clean
FROM (
    SELECT
        source_name,
        file_name,
        list_filter(expected, lambda name: list_contains(names, name) IS NOT TRUE) AS missing,
        list_filter(names, lambda name: NOT list_contains(expected, name)) AS extra,
        count(*) FILTER (line_no <> 1) AS data_lines,
        count(*) FILTER (is_malformed) AS malformed_lines
    FROM split_lines
    JOIN source_columns USING (source_name)
    GROUP BY 1, 2, 3, 4
)
