WITH cells AS (
    SELECT
        split_part(file_name, '_', 1) AS feed, header[place] AS column_name,
        CASE WHEN line_no > 1 THEN nullif(fields[place], '') END AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM {{landed_lines}})
    WHERE file_name GLOB 'awards_*.csv' OR file_name GLOB 'mileage_*.csv'
)
SELECT
    feed, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'number'
         WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001')
              AND count(TRY_CAST(cell AS DATE)) = count(cell) THEN 'date'
         WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(cell) AS value_count
FROM cells
GROUP BY feed, column_name
