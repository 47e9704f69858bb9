WITH newest AS (FROM staff_changes QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY change_seq DESC) = 1)
SELECT
    staff_id, CASE WHEN op <> 'D' THEN COLUMNS(['department', 'location_id', 'job_title', 'salary']) END,
    op = 'D' AS is_deleted, change_seq AS last_seq
FROM newest
UNION ALL
SELECT staff_id, department, location_id, job_title, salary, false, NULL FROM staff ANTI JOIN newest USING (staff_id)
