WITH features AS (
    SELECT *, filed_date - service_date AS filed_delay, last_payment_date - service_date AS last_payment_gap
    FROM {{typed_claims}}
), training AS (
    FROM features
    WHERE paid_date IS NOT NULL AND list_count([filed_delay, last_payment_gap, charge, total_payments]) = 4
)
SELECT
    claim_id,
    coalesce(f.filed_delay, (SELECT median(filed_delay) FROM training)) AS filed_delay,
    coalesce(f.last_payment_gap, (SELECT median(last_payment_gap) FROM training)) AS last_payment_gap,
    coalesce(f.charge, (SELECT median(charge) FROM training)) AS charge,
    coalesce(f.total_payments, (SELECT median(total_payments) FROM training)) AS total_payments,
    coalesce(f.primary_carrier, 'Unknown') AS primary_carrier,
    coalesce(f.claim_class, 'Unknown') AS claim_class,
    (6 - list_count([f.filed_delay, f.last_payment_gap, f.charge, f.total_payments])
       - list_count([f.primary_carrier, f.claim_class]))::INT AS missing_count
FROM features f
WHERE paid_date IS NULL
