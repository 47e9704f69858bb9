WITH planned AS (
    SELECT full_name, location_id, strftime(shift_start_date, '%Y-%m') AS month, sum(hours) AS planned_hours
    FROM {{timed_shifts}} GROUP BY ALL
), paid AS (
    SELECT full_name, location_id, month, coalesce(sum(if(isnan(hours_rounded), NULL, hours_rounded)), 0) AS paid_hours
    FROM {{payroll_lines}} GROUP BY ALL
)
SELECT
    *,
    coalesce(paid_hours, 0) - coalesce(planned_hours, 0) AS difference,
    CASE WHEN paid_hours IS NULL THEN 'shifts_only' WHEN planned_hours IS NULL THEN 'payroll_only' ELSE 'both' END
        AS presence
FROM planned FULL JOIN paid USING (full_name, location_id, month)
WHERE full_name IS NOT NULL AND location_id IS NOT NULL AND month IS NOT NULL
