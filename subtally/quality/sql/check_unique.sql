SELECT table_name, cells[1] AS record_id, count(*) AS row_count, count(DISTINCT cells) AS version_count
FROM raw_rows
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
