WITH memberships AS (
    SELECT unnest(chain) AS leader, depth + 1 - generate_subscripts(chain, 1) AS steps, salary
    FROM {{staff_reporting_chain}} JOIN staff USING (staff_id)
)
SELECT
    leader AS staff_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS team_size,
    coalesce(sum(salary), 0)::DECIMAL(22, 2) AS team_salary, max(steps)::INT AS levels_below
FROM memberships
GROUP BY ALL
