WITH sites AS (
    SELECT full_name, month, location_id, sum(hours) AS location_hours
    FROM {{payroll_lines}} WHERE location_id IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT full_name, month, location_id, facility, bonus_type, location_hours,
           if(isnan(total_amount), NULL, total_amount) AS total_amount
    FROM sites JOIN {{dated_awards}} USING (full_name, month)
), exact AS (
    SELECT * FROM paired WHERE facility = location_id
)
SELECT *, total_amount AS bonus_distributed, 'Exact Facility Match' AS allocation_method FROM exact
UNION ALL
SELECT
    *,
    round_even(
        total_amount / nullif(count(bonus_type) OVER (PARTITION BY full_name, month, bonus_type), 0) * 100, 0
    ) / 100,
    'Equal Distribution (Facility=null)'
FROM paired ANTI JOIN exact USING (full_name, month, location_id)
WHERE facility IS NULL
