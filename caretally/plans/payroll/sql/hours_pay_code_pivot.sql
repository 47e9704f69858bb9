SELECT
    first_name, last_name, month,
    sum(hours) FILTER (upper(pay_code) = 'REGULAR') AS regular_hours,
    sum(hours) FILTER (upper(pay_code) = 'CALL') AS call_hours,
    sum(hours) FILTER (upper(pay_code) = 'CALL BACK') AS call_back_hours,
    sum(hours) FILTER (upper(pay_code) = 'HOLIDAY') AS holiday_hours,
    sum(hours) FILTER (coalesce(upper(pay_code), '') NOT IN ('REGULAR', 'CALL', 'CALL BACK', 'HOLIDAY')) AS other_hours
FROM {{payroll_lines}}
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
