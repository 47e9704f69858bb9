WITH RECURSIVE reached AS (
    SELECT staff_id, staff_id AS root_id, 0 AS depth, [staff_id] AS chain,
           if(manager_id IS NULL, 'rooted', 'orphaned') AS status
    FROM staff
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT s.staff_id, root_id, depth + 1, list_append(chain, s.staff_id), status
    FROM staff s JOIN reached r ON s.manager_id = r.staff_id
)
SELECT staff_id, root_id, depth, chain, coalesce(status, 'loop') AS status
FROM staff LEFT JOIN reached USING (staff_id)
