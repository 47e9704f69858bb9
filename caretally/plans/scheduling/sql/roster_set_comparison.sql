WITH scheduled AS (SELECT first_name, last_name, location_id FROM shifts),
paid AS (SELECT first_name, last_name, location_id FROM pay_hours)
SELECT *, count(*) AS copies
FROM (
    SELECT 'either' AS comparison, * FROM (FROM scheduled UNION FROM paid)
    UNION ALL SELECT 'both', * FROM (FROM scheduled INTERSECT FROM paid)
    UNION ALL SELECT 'only_scheduled', * FROM (FROM scheduled EXCEPT FROM paid)
    UNION ALL SELECT 'only_paid', * FROM (FROM paid EXCEPT FROM scheduled)
    UNION ALL SELECT 'surplus_scheduled', * FROM (FROM scheduled EXCEPT ALL FROM paid)
)
GROUP BY ALL
