WITH cases AS (SELECT case_id, service_date, worked_hours FROM patient_cases),
march AS (FROM cases WHERE service_date BETWEEN '2024-03-01' AND '2024-03-31')
SELECT 'all' AS probe, * FROM cases
UNION ALL SELECT 'march', * FROM march
UNION ALL SELECT 'long', * FROM cases WHERE worked_hours BETWEEN 4 AND 6
UNION ALL SELECT 'both', * FROM march WHERE worked_hours BETWEEN 4 AND 6
