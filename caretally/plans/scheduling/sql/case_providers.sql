WITH slots AS (
    SELECT *, 1 AS provider_slot, regexp_extract_all(provider, '[^\s\v\x85\pZ]+') AS words FROM patient_cases
    UNION ALL
    SELECT *, 2, regexp_extract_all(provider_2, '[^\s\v\x85\pZ]+') FROM patient_cases
)
SELECT
    case_id, provider_slot, words[1] || ' ' || words[2] AS full_name, facility, service_date, patient,
    CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d')
         THEN service_date + TRY_CAST(start_time AS TIME) END AS actual_start,
    CASE WHEN regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d')
         THEN service_date + TRY_CAST(end_time AS TIME) END AS actual_end,
    worked_hours, provider_type, surgeon, file_name, page_count, notes
FROM slots
WHERE len(words) = 2
