SELECT table_name, unnest(names) AS column_name, cells[1] AS record_id, unnest(cells) AS cell FROM raw_rows
