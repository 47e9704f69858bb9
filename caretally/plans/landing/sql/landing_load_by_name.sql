WITH files AS (
    SELECT file_name, nullif(regexp_extract(file_name, '(?s)^(hours|awards|mileage)_.*\.csv$', 1), '') || '_feed'
        AS target_table
    FROM landing_files WHERE file_text IS NOT NULL
)
SELECT
    files.*,
    count(*) FILTER (target_table IS NOT NULL AND len(fields) = len(header)) AS loaded_rows,
    count(*) FILTER (target_table IS NOT NULL AND len(fields) <> len(header)) AS rejected_rows
FROM files LEFT JOIN (FROM {{landed_lines}} WHERE line_no > 1) USING (file_name)
GROUP BY ALL
