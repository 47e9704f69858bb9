SELECT
    claim_id,
    (paid_date - service_date)::INT AS days_to_paid_in_full,
    (filed_date - service_date)::INT AS filed_delay,
    (batch_date - service_date)::INT AS batch_delay,
    (last_payment_date - service_date)::INT AS last_payment_gap,
    total_payments / nullif(charge, 0) AS partial_payment_ratio,
    charge - total_payments AS balance_remaining,
    len(list_filter([payment_1, payment_2, payment_3], lambda amount: amount > 0))::INT AS payment_count,
    (secondary_code IS NOT NULL)::INT AS has_secondary
FROM {{typed_claims}}
