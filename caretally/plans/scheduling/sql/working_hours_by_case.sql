WITH worked AS (
    SELECT * REPLACE (if(actual_end < actual_start, actual_end + INTERVAL 1 DAY, actual_end) AS actual_end)
    FROM {{case_providers}}
    WHERE actual_start IS NOT NULL AND actual_end IS NOT NULL
)
SELECT
    case_id, provider_slot, c.full_name, facility, actual_start, actual_end, worked_hours, shift_id,
    if(shift_id IS NULL, 'Overtime', 'Callback') AS work_type
FROM worked c LEFT JOIN {{timed_shifts}} s
    ON s.full_name = c.full_name AND location_id = facility AND shift_start <= actual_start AND actual_end <= shift_end
WHERE upper(pay_code) IS DISTINCT FROM 'BONUS'
QUALIFY row_number() OVER (PARTITION BY case_id, provider_slot ORDER BY shift_start, shift_id) = 1
