SELECT
    * REPLACE (if(lower(pay_code) IN ('callback', 'call back'), 'Call Back', pay_code) AS pay_code),
    coalesce(lower(pay_code) IN ('callback', 'call back') AND pay_code <> 'Call Back', false) AS was_updated
FROM pay_hours
WHERE lower(pay_code) IS DISTINCT FROM 'expenses'
  AND (location_id IS NULL OR location_id IN (SELECT location_id FROM facilities))
