WITH cases AS (
    SELECT facility AS location_id, strftime(service_date, '%Y-%m') AS month, case_id, worked_hours
    FROM patient_cases WHERE service_date IS NOT NULL
), grid AS (
    SELECT location_id, unnest((SELECT list(DISTINCT month) FROM cases)) AS month, facility_name FROM facilities
)
SELECT grid.*, count(case_id) AS case_count,
       coalesce(sum(if(isnan(worked_hours), NULL, worked_hours)), 0) AS total_hours
FROM grid LEFT JOIN cases USING (location_id, month)
GROUP BY ALL
