SELECT table_name, column_name, record_id, cell AS raw_value, count(*) AS row_count
FROM raw_cells
WHERE cell IS NOT NULL AND CASE
    WHEN column_name IN ('monthly_price', 'amount')
        THEN try_cast(regexp_extract(trim(cell), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) IS NULL
    WHEN ends_with(column_name, '_date') OR column_name = 'loaded_at'
        THEN try_cast(regexp_extract(trim(cell), '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
END
GROUP BY ALL
