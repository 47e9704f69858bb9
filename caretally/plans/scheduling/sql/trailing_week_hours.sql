SELECT shift_id, full_name, shift_start_date, count(*) OVER week AS week_shifts, sum(hours) OVER week AS week_hours
FROM {{timed_shifts}}
WHERE full_name IS NOT NULL AND shift_start_date IS NOT NULL
WINDOW week AS (PARTITION BY full_name ORDER BY shift_start_date RANGE INTERVAL 6 DAYS PRECEDING)
