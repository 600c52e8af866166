-- Every export line with its fields and the names in its file's header; both are null if badly quoted.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) END AS fields
    FROM export_lines
)
SELECT
    line.*,
    header.fields AS names,
    line.line_no <> 1 AND (len(line.fields) = len(header.fields)) IS TRUE AS is_record,
    line.line_no <> 1 AND NOT is_record AS is_malformed
FROM split line
LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
