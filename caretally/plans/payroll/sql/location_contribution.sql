WITH sites AS (
    SELECT first_name, last_name, month, location_id, sum(hours) AS location_hours
    FROM {{payroll_lines}}
    WHERE coalesce(lower(pay_code), '') NOT IN ('bonus', 'call back', 'expenses')
      AND first_name IS NOT NULL AND last_name IS NOT NULL AND month IS NOT NULL AND location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(location_hours) OVER (PARTITION BY first_name, last_name, month) AS total_hours,
    round_even(location_hours / nullif(total_hours, 0) * 100 * 100, 0) / 100 AS location_percentage
FROM sites
