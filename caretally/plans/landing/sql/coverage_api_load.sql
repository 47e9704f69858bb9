WITH pages AS (
    SELECT file_name AS page, CASE WHEN json_valid(file_text) THEN file_text END AS answer
    FROM landing_files WHERE file_name GLOB 'coverage_*.json'
), records AS (
    SELECT page, as_of, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS record_index
    FROM (
        SELECT page, json_extract_string(answer, '$.as_of') AS as_of, json_extract(answer, '$.records[*]') AS records
        FROM pages
    )
)
SELECT
    page, record_index,
    CASE WHEN regexp_full_match(as_of, '\d{4}-\d\d-\d\d') AND as_of >= '0001' THEN TRY_CAST(as_of AS DATE) END AS as_of,
    json_extract_string(record, '$.account') AS account, json_extract_string(record, '$.carrier') AS carrier,
    json_extract_string(record, '$.active')::BOOLEAN AS active,
    json_extract_string(record, '$.plan.copay')::DOUBLE AS copay
FROM records
