SELECT claim_id, account, service_date, cpt_code, provider, raw.total_payments, count(*) OVER service AS copies
FROM {{typed_claims}} JOIN (SELECT claim_id, total_payments FROM claims) raw USING (claim_id)
WINDOW service AS (PARTITION BY account, service_date, cpt_code, provider)
QUALIFY claim_id = max(claim_id) OVER service
