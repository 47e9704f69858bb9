-- Shifts with their tidy name, their hours and their bounds as timestamps.
SELECT
    *,
    regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' '
        || regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS full_name,
    coalesce(if(isnan(scheduled_hours), NULL, scheduled_hours), 0) AS hours,
    CASE WHEN regexp_full_match(shift_start_time, '([01]\d|2[0-3]):[0-5]\d')
         THEN shift_start_date + TRY_CAST(shift_start_time AS TIME) END AS shift_start,
    CASE WHEN regexp_full_match(shift_end_time, '([01]\d|2[0-3]):[0-5]\d')
         THEN shift_end_date + TRY_CAST(shift_end_time AS TIME) END AS shift_end
FROM shifts
