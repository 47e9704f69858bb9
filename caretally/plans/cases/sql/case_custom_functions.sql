SELECT
    case_id,
    TRY_CAST(page_count::HUGEINT * page_count AS BIGINT) AS pages_squared,
    CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d')
              AND regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d')
         THEN date_diff('minute', TRY_CAST(start_time AS TIME), TRY_CAST(end_time AS TIME))::INT END AS clock_minutes,
    floor(clock_minutes / 15)::INT AS time_units,
    clock_minutes - 15 * time_units AS spare_minutes,
    greatest(clock_minutes / 60, if(isnan(worked_hours), NULL, worked_hours)) AS longer_hours,
    CASE WHEN page_count >= 0 THEN sqrt(page_count) END AS pages_root,
    CASE WHEN page_count BETWEEN 0 AND 20 THEN factorial(page_count::INT)::BIGINT END AS page_orderings
FROM patient_cases
