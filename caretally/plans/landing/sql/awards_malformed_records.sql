WITH checked AS (
    SELECT
        file_name, line,
        CASE WHEN len(fields) = 5
                  AND (fields[4] = '' OR regexp_full_match(fields[4], '\d{4}-\d\d-\d\d')
                                         AND TRY_CAST(fields[4] AS DATE) >= '0001-01-01')
                  AND regexp_full_match(fields[5], '(-?\d+(\.\d+)?)?')
             THEN list_transform(fields, lambda field: nullif(field, '')) END AS good
    FROM {{landed_lines}}
    WHERE file_name GLOB 'awards_*.csv' AND line_no > 1
)
SELECT
    file_name, good[1] AS full_name, good[2] AS facility, good[3] AS bonus_type, good[4]::DATE AS effective_date,
    good[5]::DOUBLE AS total_amount, CASE WHEN good IS NULL THEN line END AS bad_line
FROM checked
