WITH records AS (
    SELECT file_name, arrived_at, list_transform(
        ['first_name', 'last_name', 'period_start', 'location_id', 'pay_code', 'scheduled_hours', 'hours_rounded',
         'cost_center'],
        lambda name: nullif(fields[list_position(names, name)], '')
    ) AS cell
    FROM {{landed_lines}}
    WHERE file_name GLOB 'hours_*.csv' AND line_no > 1 AND len(fields) = len(names)
)
SELECT
    file_name, if(arrived_at < '2024-07-01', 1, 2) AS load_run, cell[1] AS first_name, cell[2] AS last_name,
    CASE WHEN regexp_full_match(cell[3], '\d{4}-\d\d-\d\d') AND cell[3] >= '0001' THEN TRY_CAST(cell[3] AS DATE) END
        AS period_start,
    cell[4] AS location_id, cell[5] AS pay_code,
    CASE WHEN regexp_full_match(cell[6], '-?\d+(\.\d+)?') THEN cell[6]::DOUBLE END AS scheduled_hours,
    CASE WHEN regexp_full_match(cell[7], '-?\d+(\.\d+)?') THEN cell[7]::DOUBLE END AS hours_rounded,
    cell[8] AS cost_center
FROM records
