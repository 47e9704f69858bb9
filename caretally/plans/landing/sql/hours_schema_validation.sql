WITH lines AS (FROM {{landed_lines}} WHERE file_name GLOB 'hours_*.csv'),
cells AS (
    SELECT *, unnest(list_distinct(expected || names)) AS column_name
    FROM (
        SELECT *, ['first_name', 'last_name', 'location_id', 'pay_code', 'period_start', 'scheduled_hours',
                   'hours_rounded'] AS expected
        FROM lines
    )
), counted AS (
    SELECT
        file_name, column_name, list_contains(expected, column_name) AS is_expected,
        list_contains(names, column_name) AS is_present,
        count(*) FILTER (line_no > 1 AND len(fields) = len(names) AND cell <> '' AND CASE
            WHEN column_name = 'period_start'
                THEN (regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND TRY_CAST(cell AS DATE) >= '0001-01-01') IS NOT TRUE
            WHEN column_name IN ('scheduled_hours', 'hours_rounded') THEN NOT regexp_full_match(cell, '-?\d+(\.\d+)?')
        END) AS bad_values
    FROM (SELECT *, fields[list_position(names, column_name)] AS cell FROM cells)
    GROUP BY ALL
)
SELECT
    file_name, column_name,
    CASE WHEN NOT is_present THEN 'missing' WHEN NOT is_expected THEN 'extra' WHEN bad_values > 0 THEN 'mistyped'
         ELSE 'ok' END AS status,
    bad_values
FROM counted
