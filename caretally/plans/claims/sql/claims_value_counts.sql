SELECT column_name, column_value, count(*) AS frequency, count(*) / (SELECT count(*) FROM claims) AS share
FROM claims
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (account, cpt_code, primary_carrier, claim_class, location_id))
GROUP BY column_name, column_value
