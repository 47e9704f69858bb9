WITH awards AS {{dated_awards}},
sites AS (SELECT DISTINCT full_name, month, location_id FROM {{payroll_lines}} WHERE location_id IS NOT NULL),
worked AS (SELECT full_name, month, list(location_id) AS worked_sites FROM sites GROUP BY ALL),
named AS (SELECT full_name, month, list(facility) AS named_sites FROM awards GROUP BY ALL)
SELECT
    full_name, facility, bonus_type, effective_date, total_amount,
    CASE WHEN full_name IS NULL OR effective_date IS NULL THEN 'incomplete'
         WHEN worked_sites IS NULL THEN 'no_hours'
         WHEN NOT list_contains(worked_sites, facility) THEN 'site_not_worked'
         WHEN facility IS NULL AND list_has_all(named_sites, worked_sites) THEN 'no_site_left' END AS reason
FROM awards LEFT JOIN worked USING (full_name, month) LEFT JOIN named USING (full_name, month)
WHERE reason IS NOT NULL
