SELECT table_name, column_name, record_id, count(*) AS row_count
FROM raw_cells
WHERE cell IS NULL
    AND column_name NOT IN ('acquisition_channel', 'email', 'end_date', 'previous_plan_id', 'new_plan_id')
GROUP BY ALL
