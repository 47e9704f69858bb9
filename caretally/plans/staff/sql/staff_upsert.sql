WITH updates AS (
    FROM staff_changes WHERE op <> 'D' QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY change_seq DESC) = 1
)
SELECT
    staff_id, department, location_id, job_title, salary,
    if(staff_id IN (SELECT staff_id FROM staff), 'updated', 'inserted') AS merge_action
FROM updates
UNION ALL
SELECT staff_id, department, location_id, job_title, salary, 'kept' FROM staff ANTI JOIN updates USING (staff_id)
