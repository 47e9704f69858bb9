WITH listed AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
           replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE claims)
), cells AS (
    SELECT column_name, if(data_type = 'double' AND cell = '-0.0', '0.0', cell) AS cell
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM claims) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    JOIN listed USING (column_name)
    WHERE data_type <> 'double' OR cell NOT LIKE '%nan'
)
SELECT
    listed.*, (SELECT count(*) FROM claims) AS row_count, count(cell) AS non_null_count,
    count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*')) AS blank_count, count(DISTINCT cell) AS distinct_count
FROM listed LEFT JOIN cells USING (column_name)
GROUP BY ALL
