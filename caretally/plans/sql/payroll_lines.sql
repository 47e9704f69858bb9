-- Payroll lines with their tidy name, month and effective hours.
SELECT
    *,
    regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' '
        || regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS full_name,
    strftime(period_start, '%Y-%m') AS month,
    if(upper(pay_code) = 'CALL', scheduled_hours, hours_rounded) AS stated_hours,
    coalesce(if(isnan(stated_hours), NULL, stated_hours), 0) AS hours
FROM pay_hours
