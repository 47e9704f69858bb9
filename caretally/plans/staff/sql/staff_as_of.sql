WITH points AS (SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01'])::TIMESTAMP AS as_of),
states AS (
    SELECT staff_id, department, location_id, job_title, salary, change_seq, op, changed_at FROM staff_changes
    UNION ALL
    SELECT staff_id, department, location_id, job_title, salary, NULL, 'I', '-infinity' FROM staff
)
SELECT as_of, staff_id, department, location_id, job_title, salary, change_seq AS last_seq
FROM points JOIN states ON changed_at::TIMESTAMP <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, staff_id ORDER BY change_seq DESC NULLS LAST) = 1 AND op <> 'D'
