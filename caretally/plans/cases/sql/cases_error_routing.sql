WITH checked AS (
    SELECT case_id, list_filter([
        CASE WHEN service_date IS NULL THEN 'no_service_date' END,
        CASE WHEN location_id IS NULL THEN 'unknown_facility' END,
        CASE WHEN len(regexp_extract_all(provider, '[^\s\v\x85\pZ]+')) IS DISTINCT FROM 2 THEN 'bad_provider' END,
        CASE WHEN (regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d')
                   AND regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d')) IS NOT TRUE THEN 'bad_time' END,
        CASE WHEN (worked_hours > 0 AND worked_hours <= 24) IS NOT TRUE THEN 'bad_hours' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM patient_cases LEFT JOIN facilities ON facility = location_id
)
SELECT case_id, if(len(reasons) = 0, 'clean', 'rejected') AS route, reasons FROM checked
