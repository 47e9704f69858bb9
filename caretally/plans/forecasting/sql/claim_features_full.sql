SELECT
    claim_id,
    (paid_date - service_date)::INT AS days_to_paid_in_full,
    (filed_date - service_date)::INT AS filed_delay,
    (batch_date - service_date)::INT AS batch_delay,
    (paid_date - last_payment_date)::INT AS last_payment_gap,
    total_payments / nullif(charge, 0) AS partial_payment_ratio,
    due_patient + due_insurance AS balance_remaining,
    len(list_filter([payment_1, payment_2, payment_3, payment_last], lambda amount: amount <> 0))::INT AS payment_count,
    (secondary_code IS NOT NULL)::INT AS has_secondary,
    charge, expected, allowed, units,
    charge / nullif(units + 1, 0) AS charge_per_unit,
    expected / nullif(charge + 1, 0) AS insurance_expected_ratio,
    allowed / nullif(charge + 1, 0) AS primary_allowed_ratio,
    CASE WHEN charge > -1 THEN ln(1 + charge) END AS log_charge,
    CASE WHEN units > -1 THEN ln(1 + units) END AS log_units,
    (dense_rank() OVER (ORDER BY coalesce(
        COLUMNS('^(cpt_code|.*_carrier|claim_class|provider|referrer|location_id|provider_category)$'), 'nan'
    )) - 1)::INT AS "\1_enc"
FROM {{typed_claims}}
