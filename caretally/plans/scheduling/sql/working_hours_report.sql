SELECT
    case_id, provider_slot, shift_id, c.full_name, facility, service_date, patient, actual_start, actual_end,
    worked_hours, task_name, shift_start_date, shift_start_time, shift_end_date, shift_end_time, scheduled_hours,
    pay_code,
    CASE WHEN actual_start < shift_start OR actual_end > shift_end THEN 'Overtime'
         WHEN actual_start >= shift_start AND actual_end <= shift_end AND upper(pay_code) IS DISTINCT FROM 'BONUS'
         THEN 'Callback' END AS work_type
FROM {{case_providers}} c JOIN {{timed_shifts}} s ON s.full_name = c.full_name AND location_id = facility
WHERE work_type IS NOT NULL
