WITH measured AS (
    SELECT
        file_name, arrived_at,
        nullif(regexp_extract(file_name, '^([a-z]+)_\d{8}_\d+\.(csv|json|log)$', 1), '') AS feed,
        strlen(file_text) AS size_bytes, declared_rows,
        CASE WHEN file_name LIKE '%.csv' AND file_text IS NOT NULL
             THEN greatest(len(list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda x: x <> '')) - 1, 0) END
            AS record_count
    FROM landing_files
)
SELECT
    * EXCLUDE (arrived_at),
    CASE WHEN size_bytes IS NULL OR arrived_at IS NULL THEN 'missing'
         WHEN feed IS NULL THEN 'bad_name'
         WHEN size_bytes = 0 THEN 'empty'
         WHEN record_count <> declared_rows THEN 'count_mismatch'
         ELSE 'ok' END AS status
FROM measured
