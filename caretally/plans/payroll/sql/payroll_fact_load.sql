WITH people AS (
    SELECT
        regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' '
            || regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS full_name,
        count(*) AS namesakes, if(count(*) = 1, min(staff_id), NULL) AS staff_id
    FROM staff
    GROUP BY 1
)
SELECT
    l.full_name, period_start, l.location_id, pay_code, if(isnan(stated_hours), NULL, stated_hours) AS hours,
    p.staff_id, version_no, department, job_title,
    CASE WHEN l.full_name IS NULL OR period_start IS NULL THEN 'incomplete'
         WHEN namesakes IS NULL THEN 'unknown_person'
         WHEN namesakes > 1 THEN 'ambiguous'
         WHEN version_no IS NULL THEN 'not_employed'
         ELSE 'matched' END AS status
FROM {{payroll_lines}} l
LEFT JOIN people p ON p.full_name = l.full_name
LEFT JOIN {{staff_history_scd2}} h
    ON h.staff_id = p.staff_id AND period_start IS NOT NULL
    AND (valid_from IS NULL OR valid_from <= period_start) AND (valid_to IS NULL OR period_start < valid_to)
