SELECT
    (grouping(market) + grouping(location_id) + grouping(month))::INT AS rolled_up,
    market, location_id, month, count(*) AS line_count, sum(hours) AS total_hours
FROM {{payroll_lines}} LEFT JOIN facilities USING (location_id)
GROUP BY ROLLUP (market, location_id, month)
HAVING line_count > 0
