SELECT
    first_name, last_name, month,
    string_agg(location_id, ',' ORDER BY period_start, location_id) AS site_text,
    list_sort(list_distinct(list(location_id))) AS site_set,
    coalesce(list(pay_code ORDER BY pay_code) FILTER (pay_code IS NOT NULL), []) AS pay_codes
FROM {{payroll_lines}}
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
