-- DuckDB changes case one character to one, so the sharp s, which becomes two letters, is spelled out first.
WITH tidy AS (
    SELECT
        staff_id, job_title, location_id,
        regexp_replace(COLUMNS(['first_name', 'last_name', 'email', 'city']),
                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM (SELECT *, address.city AS city FROM staff)
)
SELECT
    staff_id,
    upper(replace(last_name, 'ß', 'ss')) || ', ' || first_name AS sort_name,
    upper(replace(left(first_name, 2) || left(last_name, 2), 'ß', 'ss')) AS badge,
    coalesce(job_title, '?') || ' (' || coalesce(location_id, '?') || ')' AS caption,
    {'email': lower(email), 'city': city} AS contact
FROM tidy
