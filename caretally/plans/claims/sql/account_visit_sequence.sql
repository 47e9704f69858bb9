SELECT
    claim_id, account, service_date,
    lag(claim_id) OVER visits AS previous_claim_id, lead(claim_id) OVER visits AS next_claim_id,
    (service_date - lag(service_date) OVER visits)::INT AS days_since_previous,
    first_value(cpt_code) OVER visits AS first_code, nth_value(cpt_code, 2) OVER visits AS second_code,
    last_value(cpt_code) OVER visits AS last_code
FROM {{typed_claims}}
WHERE account IS NOT NULL AND service_date IS NOT NULL
WINDOW visits AS (
    PARTITION BY account ORDER BY service_date, claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
