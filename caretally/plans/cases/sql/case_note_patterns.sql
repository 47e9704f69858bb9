SELECT
    case_id,
    regexp_matches(notes, '^(?i)urgent') AS starts_urgent,
    regexp_extract_all(notes, '\d+') AS numbers,
    regexp_split_to_array(notes, '\d+') AS pieces,
    regexp_replace(notes, '[\s\v\x85\pZ]+', '', 'g') AS squeezed,
    len(regexp_extract_all(notes, '[\s\v\x85\pZ]+'))::INT AS runs_removed,
    nullif(regexp_extract(notes, '(\d{3}) (\d{2})', 1), '') AS group_1,
    nullif(regexp_extract(notes, '(\d{3}) (\d{2})', 2), '') AS group_2,
    (strpos(notes, group_1 || ' ' || group_2) - 1)::INT AS match_start,
    match_start + 6 AS match_end
FROM patient_cases
WHERE notes IS NOT NULL
