WITH modes (write_mode, keeps_first, keeps_second) AS (
    VALUES ('append', true, true), ('overwrite', false, true), ('ignore', true, false), ('error', true, false)
), awards AS (
    SELECT coalesce(effective_date < '2024-07-01', false) AS is_first, total_amount FROM facility_bonus
)
SELECT
    write_mode,
    count(*) FILTER (is_first) AS first_rows,
    count(*) FILTER (NOT is_first) AS second_rows,
    coalesce(sum(if(isnan(total_amount), NULL, total_amount)), 0) AS amount,
    write_mode = 'error' AS failed
FROM modes LEFT JOIN awards ON if(is_first, keeps_first, keeps_second)
GROUP BY write_mode
