-- Each non-empty line of each landed file, split into fields, with its file's header. Line 1 is the header.
WITH files AS (
    SELECT file_name, arrived_at, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda x: x <> '') AS lines
    FROM landing_files
), lines AS (
    SELECT file_name, arrived_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)
    ) AS fields
    FROM lines
)
SELECT
    *,
    first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header,
    list_transform(header, lambda x: trim(x, ' ')) AS names
FROM split
