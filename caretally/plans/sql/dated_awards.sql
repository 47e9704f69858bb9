-- Awards with their tidy name and month.
SELECT
    * REPLACE (regexp_replace(full_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS full_name),
    strftime(effective_date, '%Y-%m') AS month
FROM facility_bonus
