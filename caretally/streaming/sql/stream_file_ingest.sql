SELECT
    file_name, nullif(fields[1], '') AS full_name, nullif(fields[2], '') AS facility,
    nullif(fields[3], '') AS bonus_type, nullif(fields[4], '') AS effective_date, nullif(fields[5], '') AS total_amount
FROM {{landed_lines}}
WHERE file_name GLOB 'awards_*.csv' AND line_no > 1
