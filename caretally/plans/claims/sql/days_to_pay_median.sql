SELECT
    primary_carrier, count(*) AS claim_count,
    median(paid_date - service_date) AS median_days, median(total_payments) AS median_payment
FROM {{typed_claims}}
WHERE service_date IS NOT NULL AND paid_date IS NOT NULL
GROUP BY ALL
