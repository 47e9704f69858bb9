WITH moments AS (
    SELECT
        staff_id, changed_at,
        CASE WHEN op <> 'D' THEN struct_pack(department, location_id, job_title, salary) END AS state
    FROM staff_changes
    QUALIFY row_number() OVER (PARTITION BY staff_id, changed_at ORDER BY change_seq DESC) = 1
    UNION ALL
    SELECT staff_id, NULL, struct_pack(department, location_id, job_title, salary) FROM staff
), effective AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY staff_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY staff_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM effective
)
SELECT
    staff_id, (row_number() OVER (PARTITION BY staff_id ORDER BY changed_at NULLS FIRST))::INT AS version_no,
    state.*, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE state IS NOT NULL
